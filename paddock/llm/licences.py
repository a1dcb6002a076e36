"""Licence recognition by sentences and ordered rules.

Each licence-like sentence of a text, wrapped or not, is looked up among the
ways to name a licence and the standard sentences of licence texts. The
identifiers found, in text order, are matched against licence rules from the
most specific on: "GPL-3.0" followed by "or later" is another licence than
"GPL-3.0" alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table

# All patterns below are for normalised text: lower case, "license" with an s,
# single spaces instead of other signs.


def version(n: str) -> str:
    return f"(?: ?version| ?v)? ?{n}"


def gnu(name: str, n: str = "") -> str:
    by = "(?: as published by the free software foundation)?"
    return f"(?:the )?(?:gnu )?(?:{name}){by}" + (f"(?: either)?{version(n)}(?: of the license)?{by}(?: only)?" if n else "")


GNU = {"agpl": "affero general public license|agpl", "gpl": "general public license|gpl",
       "lgpl": "(?:lesser|library) general public license|lgpl"}
GNU_VERSIONS = {"agpl3": ("agpl", "3(?: 0)?", "AGPL-3.0"), "lgpl3": ("lgpl", "3(?: 0)?", "LGPL-3.0"),
                "lgpl21": ("lgpl", "2 1", "LGPL-2.1"), "lgpl2": ("lgpl", "2(?: 0)?", "LGPL-2.0"),
                "gpl3": ("gpl", "3(?: 0)?", "GPL-3.0"), "gpl2": ("gpl", "2(?: 0)?", "GPL-2.0")}
CC_TERMS = {"by": "(?:attribution|by)", "nc": "(?:non ?commercial|nc)", "sa": "(?:share ?alike|sa)", "nd": "(?:no ?deriv(?:ative)?s?|nd)"}
CC_KINDS = ("by nc sa", "by nc nd", "by nc", "by sa", "by nd", "by")
CC_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")

# How a licence is named, and its identifier.
NAMES = {
    "(?:or|and) (?:at your option )?(?:any )?later(?: versions?)?": "or_later",
    "apache(?: software)?(?: license)?" + version("2(?: 0)?") + "(?: license)?": "apache2",
    "mit 0|mit no attribution(?: license)?": "mit0",
    "(?:mit|expat)(?: license)?": "mit",
    "isc(?: license)?": "isc",
    "bsd 4 clause(?: license)?|(?:4|four) clause bsd(?: license)?": "bsd4",
    "bsd 3 clause(?: license)?|(?:(?:3|three) clause|new|modified|revised) bsd(?: license)?": "bsd3",
    "bsd 2 clause(?: license)?|(?:(?:2|two) clause|simplified) bsd(?: license)?": "bsd2",
    "bsd(?: style)?(?: license)?": "bsd",
    **{gnu(GNU[kind], n): key for key, (kind, n, _) in GNU_VERSIONS.items()},
    **{gnu(name): kind for kind, name in GNU.items()},
    "(?:mozilla public license|mpl)" + version("2(?: 0)?"): "mpl2",
    "(?:eclipse public license|epl)" + version("2(?: 0)?"): "epl2",
    "(?:boost software license|bsl)" + version("1 0"): "boost",
    "zlib(?: license)?": "zlib",
    "unlicense": "unlicense",
    "(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?(?: universal)?(?: license)?": "cc0",
    **{f"(?:creative commons|cc) {' '.join(CC_TERMS[t] for t in kind.split())} {n}(?: international| unported| generic)?"
       "(?: public)?(?: license)?": f"cc_{kind} {n}".replace(" ", "_") for kind in CC_KINDS for n in CC_VERSIONS},
}

# What stands before a name in a sentence that places something under a licence.
OPENINGS = (
    "(?:(?:this|these|the|our|all) (?:[^ ]+ ){1,5}?(?:is|are) )?(?:dual |also |hereby )?"
    "(?:(?:made )?available|distributed|licensed|offered|provided|published|released)(?: to you)? under"
    "(?: the)?(?: terms(?: and conditions)? of)?(?: either)?(?: of)?(?: the| an?)?",
    "(?:this|the) (?:[^ ]+ ){1,3}?is free software you can redistribute it and or modify it under the terms of",
    "this source code form is subject to the terms of the",
    "use of this source code is governed by an?",
    "(?:spdx )?license(?: identifier)?",
)
# What may follow the names.
ENDING = ("(?: the license)?(?: at your option)?(?: (?:that can be found in|see) the license(?: file)?(?: for (?:more )?details)?)?"
          "(?: https? (?:[^ ]+ ){0,12}?[^ ]+)?")

# Sentences of licence texts. "terms" belong to several licences and show none.
NO_WARRANTY = ("unless required by applicable law or agreed to in writing software distributed under the license is "
               "distributed on an as is basis without warranties or conditions of any kind either express or implied")
SENTENCES = {
    "you may obtain a copy of the license at https? (?:www )?apache org licenses license 2 0(?: html| txt)?"
    f"(?: {NO_WARRANTY})?": "apache2",
    "apache license version 2 0 january 2004(?: https? www apache org licenses)?": "apache2",
    "you may not use this (?:file|work|software) except in compliance with the license": "terms",
    "you may obtain a copy of the license at": "terms",
    NO_WARRANTY: "terms",
    "see the license for the specific language governing permissions and limitations under the license": "terms",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights "
    "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
    "whom the software is furnished to do so subject to the following conditions": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights "
    "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
    "whom the software is furnished to do so": "mit0",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted"
    "(?: provided that the following conditions are met)?": "bsd_terms",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution(?: and)?": "bsd_binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledge?ment": "bsd_adverts",
    "neither the names? of (?:[^ ]+ ){1,15}?may be used to endorse or promote products derived from this software without "
    "specific prior written permission": "bsd_names",
    "gnu general public license version 3 29 june 2007": "gpl3",
    "gnu general public license version 2 june 1991": "gpl2",
    "see the gnu (?:affero |lesser |library )?general public license for more details": "terms",
    "you should have received a copy of the gnu (?:affero |lesser |library )?general public license along with this "
    "(?:program|library|software|file)": "terms",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "(?:copyright (?:[^ ]+ ){1,12}?)?all rights reserved": "all_rights",
}

# Licence and the identifier sequence that shows it, first match first.
RULES = (
    *[(f"{name}-or-later", f"{key} or_later") for key, (_, _, name) in GNU_VERSIONS.items()],
    *[(f"{name}-only", key) for key, (_, _, name) in GNU_VERSIONS.items()],
    *[(kind.upper(), kind) for kind in GNU],
    *[(f"CC-{kind.upper().replace(' ', '-')}-{n.replace(' ', '.')}", f"cc_{kind} {n}".replace(" ", "_"))
      for kind in CC_KINDS for n in CC_VERSIONS],
    ("CC0-1.0", "cc0"),
    ("Apache-2.0", "apache2"),
    ("MPL-2.0", "mpl2"),
    ("EPL-2.0", "epl2"),
    ("BSL-1.0", "boost"),
    ("Zlib", "zlib"),
    ("Unlicense", "unlicense"),
    ("MIT-0", "mit0"),
    ("MIT", "mit"),
    ("ISC", "isc"),
    ("BSD-4-Clause", "bsd_terms bsd_binary bsd_adverts bsd_names"),
    ("BSD-4-Clause", "bsd4"),
    ("BSD-3-Clause", "bsd_terms bsd_binary bsd_names"),
    ("BSD-3-Clause", "bsd3"),
    ("BSD-2-Clause", "bsd_terms bsd_binary"),
    ("BSD-2-Clause", "bsd2"),
    ("BSD", "bsd_terms"),
    ("BSD", "bsd"),
    ("all-rights-reserved", "all_rights"),
)
UNKNOWN = "unknown"

# A sentence without any of these words cannot be a licence sentence.
HINT = (r"(?i)licen[cs]e|hereby\W+granted|any\W+later\W+version|redistribution\W+and\W+use|all\W+rights\W+reserved"
        r"|the\W+public\W+domain")
END = "\u0001"  # marks the end of a sentence or paragraph; "\n" that of a wrapped line
BREAK = f"[\n{END}]"


def marked_sentences(text: Column) -> Column:
    """Normalised text in which the ends of sentences and lines are marked."""
    for pattern, new in ((r"[.!?;:][\"'”’)\]]{0,3}(?=\s|$)", END), (r"(?<=\d)\+", " or later"),
                         (rf"[^\p{{L}}\p{{M}}\p{{N}}\n{END}]+", " "), (f" ?({BREAK}) ?", "$1"), (f"{BREAK}{{2,}}", END)):
        text = F.regexp_replace(text, pattern, new)
    return F.concat(F.lit(END), F.replace(F.lower(F.trim(text)), F.lit("licence"), F.lit("license")), F.lit(END))


def first_match(text: Column, known: dict[str, str]) -> Column:
    """Identifier of the first pattern that the whole text matches, or NULL."""
    return F.coalesce(*[F.when(text.rlike(f"^(?:{p})$"), name) for p, name in known.items()])


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence-like sentences in text order, ``unknown`` for
    those not known; empty for NULL texts and texts without any. A sentence
    that names several licences gives several."""
    name = f"(?:{'|'.join(NAMES)})"
    naming = f"(?:{'|'.join(OPENINGS)}) {name}(?:(?: or| and)?(?: the)? {name}){{0,4}}{ENDING}"
    # A known sentence may be wrapped anywhere. It starts and ends with a sentence or line.
    words = f"(?:[0-9]{{1,2}} )?(?:{'|'.join(SENTENCES)}|{naming})".replace("[^ ]", "\0")
    known = f"(?<={BREAK})(?<! not\n)(?:{words.replace(' ', f'[ \n{END}]')})(?={BREAK})".replace("\0", f"[^ \n{END}]")

    def identified(sentence: Column) -> Column:
        plain = F.regexp_replace(F.translate(sentence, f"\n{END}", "  "), "^[0-9]{1,2} ", "")
        named = F.regexp_extract_all(F.regexp_replace(plain, " https? .*", ""), F.lit(f"(?<![^ ]){name}(?![^ ])"), F.lit(0))
        whole = first_match(plain, SENTENCES)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(named, lambda n: first_match(n, NAMES)))

    def in_order(marked: Column) -> Column:
        found = F.regexp_extract_all(marked, F.lit(known), F.lit(0))
        # What lies between known sentences: each other licence-like sentence is unknown.
        others = F.transform(F.split(marked, known), lambda s: F.transform(
            F.filter(F.split(s, END), lambda x: x.rlike(HINT)), lambda _: F.lit(UNKNOWN)))
        ids = F.transform(found, identified)
        return F.flatten(F.transform(others, lambda o, i: F.concat(o, F.coalesce(F.get(ids, i), F.array().cast("array<string>")))))

    found = F.transform(F.array(marked_sentences(text)), in_order)[0]
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def licences(ids: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Every licence that an identifier sequence shows, in rule order. What a
    rule has matched is used up, so a general rule does not repeat it."""
    state = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(seq.split()) + " ").alias("seq"))
                      for name, seq in rules])

    def apply(s: Column, rule: Column) -> Column:
        hit = s["left"].contains(rule["seq"])
        return F.struct(F.when(hit, F.replace(s["left"], rule["seq"], F.lit(" | "))).otherwise(s["left"]).alias("left"),
                        F.when(hit, F.array_union(s["found"], F.array(rule["name"]))).otherwise(s["found"]).alias("found"))

    found = F.aggregate(table, state, apply, lambda s: s["found"])
    return F.when(F.size(ids) > 0, found).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``sentences`` (identifiers in text
    order), ``licences`` and ``licence``, the most specific one. ``licence`` is
    ``unknown`` if only unknown licence sentences occur, and NULL without any."""
    found = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentences"))
    named = found.withColumn("licences", licences(F.col("sentences")))
    first = F.when(F.size("licences") > 0, F.get("licences", F.lit(0))).when(F.size("sentences") > 0, UNKNOWN)
    return named.withColumn("licence", first)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document of a folder states."""
    return scan_licences(corpus_table(spark, folder, "documents"))
