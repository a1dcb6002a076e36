"""Trained operators on held-out rows, and the list, licence and mix operators."""

from __future__ import annotations

import datetime as dt
import random
import textwrap

from pyspark.sql import functions as F

from paddock.llm import licences, mixing, rating, toxicity, url_lists


def test_toxicity_on_held_out_rows(spark, docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(600):  # invented texts; "grumbok" is an insult made up for this test
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        bad = i % 5 == 0
        for word in ["grumbok", "Idiot!", "scum"] * bad:
            words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = table.where(toxicity.held_out(F.col("doc_id"))).withColumn("score", model.score(F.col("text"))).collect()
    assert len(scored) > 60 and sum((r["score"] >= 0.5) == r["toxic"] for r in scored) >= 0.97 * len(scored)
    assert docs.select(model.score(F.col("text")).alias("s")).where("s >= 0.5 OR s IS NULL").count() == 0
    assert model.weights[toxicity.word_number("vermin")] > 0  # in the lexicon, but in none of these texts
    untrained = toxicity.train_toxicity(no_docs, table.select("doc_id", "toxic").limit(0))
    assert docs.select(untrained.score(F.col("text")).alias("s")).where("s >= 0.5").count() == 0


def test_writing_patterns_are_seen_in_the_raw_text():
    number = toxicity.toxicity_features()
    # Made-up insults and plain counterparts.
    for name, shown, plain in (("shouting", "GO AWAY NOW, WHO ASKED YOU", "Go away now, who asked NASA"),
                               ("masked", "what an id*ot", "what an idiot at a*b"), ("aimed", "You are such a liar", "he met a liar")):
        assert toxicity.pattern_number(name) in number(shown) and toxicity.pattern_number(name) not in number(plain)


def test_rating_orders_grades(spark, docs, no_docs):
    rng = random.Random(3)
    kinds = [["###", "$$$", "x1"], ["plain", "words", "here"], ["careful", "clear", "prose"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=60)), i % 3) for i in range(450)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = rating.train_rating(table, table.where("doc_id < 300").select("doc_id", "grade"))
    got = table.where("doc_id >= 300").withColumn("r", model.rate(F.col("text"))).collect()
    assert sum(round(r["r"]["expected_grade"]) == r["grade"] for r in got) >= 0.95 * len(got)
    assert all(r["r"]["tail"][0] >= r["r"]["tail"][1] for r in got)
    assert docs.select(model.rate(F.col("text")).alias("r")).where("r.expected_grade IS NULL").count() == 0
    rating.train_rating(no_docs, table.select("doc_id", "grade"))


def test_licences(spark, docs):
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0"),
            (2, "This work is licensed under the GNU General Public License, version 3; or, at your option, any later version.",
             "GPL-3.0-or-later"),
            (3, "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
            (4, "Licensed under a licence of our own.", "unknown"), (5, "No terms here.", None), (6, None, None), (7, "", None)]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {r["doc_id"]: r["licence"] for r in got.collect()} == {i: want for i, _, want in rows}


def test_standard_licence_notices(spark):
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
           'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
           'to permit persons to whom the Software is furnished to do so, subject to the following conditions:')
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution.")
    names = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
           "later version.")
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
              'with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless '
              'required by applicable law or agreed to in writing, software distributed under the License is distributed on an '
              '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.')
    notices = [(mit, ["MIT"]), (bsd, ["BSD-2-Clause"]), (bsd + names, ["BSD-3-Clause"]), (gpl, ["GPL-3.0-or-later"]),
               (apache, ["Apache-2.0"]), ("This work is licensed under CC BY 4.0.", ["CC-BY-4.0"]),
               ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
               ("SPDX-License-Identifier: MIT", ["MIT"]), ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
               ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]),
               ("This file is not licensed under the MIT License.", [])]
    rows = []
    for notice, want in notices:
        for width in (30, 72, 10_000):
            lines = textwrap.wrap(notice, width, break_on_hyphens=False)
            rows += [(len(rows), "\n".join(lines), want), (len(rows) + 1, "\n".join(["import os", *[f"# {x}" for x in lines], "x = 1"]), want)]
    got = licences.scan_licences(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")).collect()
    found = {r["doc_id"]: r["licences"] for r in got}
    assert [(t, found[i]) for i, t, want in rows if found[i] != want] == []


def test_url_lists(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.example.org", "block", day(5)), ("bad.example.org", "release", day(10)),
               ("example.net", "block", day(2)), ("www.example.net/ok", "release", day(3)), (None, "block", day(1))]
    captures = [(1, "http://bad.example.org/a", day(4), False), (2, "http://bad.example.org/a", day(5), True),
                (3, "https://BAD.example.org:8080?q", day(9), True), (4, "http://bad.example.org/", day(10), False),
                (5, "http://www.example.net/x/y", day(9), True), (6, "http://www.example.net/ok/y?z", day(9), False),
                (7, "http://www.example.net/ok", day(2), True), (8, None, day(9), False), (9, "nonsense", day(9), False),
                (10, "http://notexample.net/", day(9), False), (11, "http://example.net/", None, False)]
    got = url_lists.judge_captures(
        spark.createDataFrame([c[:3] for c in captures], "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "rule string, action string, listed_at timestamp"))
    assert {r["page_id"]: r["blocked"] for r in got.collect()} == {c[0]: c[3] for c in captures}


def test_captures_with_one_id_are_judged_apart(spark, monkeypatch):
    day = dt.datetime(2024, 1, 1)
    captures = [(1, "http://bad.example/x", day), (1, "http://good.example/x", day), (None, "http://bad.example/x", day)]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame([("bad.example", "block", day)], "rule string, action string, listed_at timestamp"))
    assert sorted((r["url"], r["blocked"]) for r in got.collect()) == [
        ("http://bad.example/x", True), ("http://bad.example/x", True), ("http://good.example/x", False)]


def test_deep_rules_and_paths_with_capitals_apply(spark):
    day = dt.datetime(2024, 1, 1)
    rules = ["example.org/1/2/3/4/5/6", "b.c.d.e.f.g.example.net", "Example.com/Docs"]
    urls = {"http://example.org/1/2/3/4/5/6/7": True, "http://example.org/1/2/3/4/5": False, "http://a.b.c.d.e.f.g.example.net/": True,
            "http://c.d.e.f.g.example.net/": False, "http://example.com/Docs/x": True, "http://example.com/docs/x": False}
    got = url_lists.judge_captures(
        spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame([(r, "block", day) for r in rules], "rule string, action string, listed_at timestamp"))
    assert {r["url"]: r["blocked"] for r in got.collect()} == urls


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 100), ("a", "x", "2", 5), ("a", "y", "3", 10), ("b", "x", "4", 15)],
                                   "domain string, lang string, source string, capacity bigint")
    got = {r["source"]: r["budget"] for r in mixing.leaf_budgets(leaves, 60.0, {}).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"4": 15, "3": 10, "2": 5, "1": 30}


def test_nodes_without_weight_are_left_out(docs):
    clashing = docs.withColumns({c: F.lit("clash") for c in ("epochs", "epoch", "_last", "_last_part", "rest")})
    got = mixing.mix(clashing, {"lang": {"en": 0.0}}, budget_share=0.3)
    assert got.columns == [*docs.columns, "epochs", "_last", "_last_part", "rest", "epoch"]
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.TOKEN)), F.lit(0))
    used = {r["lang"]: r["n"] for r in got.groupBy("lang").agg(F.sum(size).alias("n")).collect()}
    assert "en" not in used and sum(used.values()) >= 0.3 * docs.agg(F.sum(size)).first()[0] - 1


def test_mix_keeps_whole_epochs_and_meets_quotas(docs, no_docs):
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.TOKEN)), F.lit(0))
    total = docs.agg(F.sum(size)).first()[0]
    longest = docs.agg(F.max(size)).first()[0]
    got = mixing.mix(docs, {}, budget_share=1.5, max_epochs=2)
    used = got.agg(F.sum(size)).first()[0]
    assert 1.5 * total - 1 <= used <= 1.5 * total + longest * 9
    assert got.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert got.columns == [*docs.columns, "epoch"] and mixing.mix(no_docs).count() == 0
