"""Quality rules for texts, cheapest rejections first.

Every text gets a few exact counts and a base verdict from them. Texts that
pass go through a cascade of rules that stops at the first rejection. The
order does not change the verdict, only its cost: each rule's running time and
share of rejected texts are measured on a sample, and the rules run by
rejections per second.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.storage import corpus_table, stored

BLANK = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words in a run that counts as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_TEXTS = 2_000  # texts that the rules are timed on, about

# When a text is rejected, in SQL over its counts, ``text`` and ``words``.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND n_dup_lines > 0.3 * size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words OR word_chars > 18 * n_words",
    "few_distinct_words": "size(array_distinct(words)) < 0.3 * n_words",
    "shouting": "regexp_count(text, '\\\\p{Lu}{2,}') > 0.3 * n_words",
    "exclamations": "regexp_count(text, '[!?]{2,}') > 0.1 * n_words",
}


def let(name: str, value: str, then: str) -> str:
    """SQL for ``then`` with ``name`` standing for ``value``, which is computed
    once even where Spark moves the expression into a filter."""
    return f"transform(array({value}), {name} -> {then})[0]"


def repeated_words(words: str) -> str:
    """SQL: how many words lie in a run of ``WINDOW`` words found twice or more."""
    run = ", ".join(f"get(w, i + {k})" for k in range(WINDOW))
    runs = f"transform(sequence(0, size(w) - {WINDOW}), i -> xxhash64({run}))"
    starts = ("array_sort(transform(filter(o, (x, k) -> x.h = get(o, k - 1).h OR x.h = get(o, k + 1).h), x -> x.i))")
    # A run adds the words since the one before it began, at most its own.
    covered = (f"aggregate({starts}, struct(0 AS n, -{WINDOW} AS last),"
               f" (a, s) -> struct(a.n + least({WINDOW}, s - a.last) AS n, s AS last), a -> a.n)")
    # Few texts repeat a run, and only they are sorted to find where.
    found = (f"CASE WHEN size(array_distinct(r)) = size(r) THEN 0 ELSE "
             f"{let('o', 'array_sort(transform(r, (h, i) -> struct(h AS h, i AS i)))', covered)} END")
    return let("w", words, f"CASE WHEN size(w) <= {WINDOW} THEN 0 ELSE {let('r', runs, found)} END")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``words`` with the counts of each text:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words inside a run of ``WINDOW`` words that the text
    holds twice or more). A NULL text counts as empty and has zeros."""
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.filter(F.split("text", BLANK), lambda w: w != ""))
    lines = split.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_BLANK)))
    return lines.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(repeated_words("words")).cast("long").alias("n_repeat_words"))


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rule_order(docs: DataFrame, rules: dict[str, str] = RULES, sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """Rule names by rejected texts per second on a sample of ``docs``, best
    first. With nothing to measure the given order stays."""
    share = min(1.0, sample_texts / max(1, docs.count()))
    sample = stored(text_counts(docs.sample(share, seed=17)), "quality-sample").where(~base_failed())
    worth = {}
    for name, rejects in [("", "false"), *rules.items()]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rejects))).first()[0]
        worth[name] = rejected, time.perf_counter() - began
    idle = worth.pop("")[1]  # what any query over the sample takes
    return sorted(rules, key=lambda name: -worth[name][0] / max(worth[name][1] - idle, 1e-3))


def judge(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The counts of each text with ``base_failed`` and ``kept``. Empty and
    NULL texts fail; repeated rows are judged alike."""
    rejected = " OR ".join(f"({rules[name]})" for name in rule_order(docs, rules)) or "false"
    return (text_counts(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", F.expr(f"CASE WHEN base_failed THEN false ELSE NOT ({rejected}) END"))
            .drop("text", "words"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a folder."""
    return judge(corpus_table(spark, folder, "documents"))
