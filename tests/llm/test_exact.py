"""Operators with an exact result, against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from paddock.llm import fingerprints, packing, quality, repeats, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_similar_groups(docs, no_docs):
    sets = {}
    for i, t in texts(docs):
        w = WORD.findall(t.encode().lower().decode())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = rows(similar.similar_groups(docs.withColumn("n_shingles", F.lit("clash"))))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20
    assert similar.similar_groups(no_docs).count() == 0


def test_repeats(docs, no_docs):
    first, expected = {}, {}
    for i, t in texts(docs):
        w = WORD.findall(t)
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                keep[k:k + 13] = [False] * 13
        expected[i] = (len(w), len(w) - sum(keep), [x for x, k in zip(w, keep) if k])
    got = rows(repeats.without_repeats(docs.withColumn("hits", F.lit("clash"))))
    assert {r["hits"] for r in got.values()} == {"clash"}
    assert {i: (r["n_words"], r["n_removed"], WORD.findall(r["text"])) for i, r in got.items()} == expected
    assert sum(e[1] for e in expected.values()) > 500
    assert repeats.without_repeats(no_docs).count() == 0


def test_text_counts(docs, no_docs):
    expected = {}
    for i, t in texts(docs):
        w = WORD.findall(t)
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
    got = rows(quality.judge(docs))
    assert {i: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
            for i, r in got.items()} == expected
    assert not got[1]["kept"] and got[22]["kept"]  # NULL text; one long text of many words
    assert quality.judge(no_docs).count() == 0


def test_plan_fills_each_sequence_without_gaps():
    counts = {100: 7, 64: 3, 55: 9, 45: 4, 34: 5, 33: 40, 20: 11, 3: 90, 1: 2}
    places, used = {}, Counter()
    for r in packing.packing_plan(counts, 100).itertuples():
        for k in range(r.run):
            places.setdefault(r.sequence_id + k, []).append((r.offset, r.length))
        used[r.length] += r.run
    assert used == counts
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    assert len(places) <= -(-sum(n * c for n, c in counts.items()) // 100) + 4


def test_packed_tokens_give_the_texts_back(docs, no_docs):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.stored(packing.token_pieces(docs, path, 512), "pieces")
    packed = packing.pack(pieces, 512)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequence_tokens(packed).collect()}
    assert max(map(len, whole.values())) <= 512
    found: dict[int, dict] = {}
    for r in packed.collect():
        found.setdefault(r["doc_id"], {})[r["start"]] = whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
    # Another library with the same vocabulary must agree, on odd signs too.
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    encode = packing.load_encoder(path)
    assert encode("a" + " " * 1_000_000 + "b") == tokenizer.encode("a" + " " * 1_000_000 + "b", add_special_tokens=False).ids
    for text in ("a  b\u3000c \x1c\x85 d\u200b", "\u00bd \u0663 x\u0301 \u65e5\u672c 🙂🙂 I'll\n\n x  ", "a<|endoftext|> b"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    for i, t in texts(docs):
        ids = np.concatenate([found[i][k] for k in sorted(found[i])])
        assert ids[-1] == 0 and tokenizer.decode([*map(int, ids[:-1])], skip_special_tokens=False) == t
    assert packing.pack_documents(no_docs, path).count() == 0


def test_fingerprints_find_edits(docs, no_docs):
    made = docs.select("doc_id", fingerprints.chains(F.coalesce("text", F.lit(""))).alias("own"),
                       fingerprints.chains(F.concat(F.coalesce("text", F.lit("")), F.lit(" the new end here"))).alias("more"))
    got = rows(made.withColumn("near", fingerprints.likeness(F.col("own"), F.col("more"))))
    by_text = {}
    for i, t in texts(docs):
        assert by_text.setdefault(t, got[i]["own"]) == got[i]["own"]
        assert len(t.split()) < 30 or "the the" in t or got[i]["near"] > 0.5


def test_one_word_edits_keep_fingerprints_alike(spark):
    rows = []
    for n_words in (60, 900):
        for anchors in range(16):  # made-up texts with few common words
            words = [f"w{k * 7919 % 5003}" for k in range(n_words)]
            for k in range(anchors):
                words[(k + 1) * n_words // 17] = "the"
            at = n_words // 17
            rows += [(" ".join(words), " ".join([*words[:at], *words[at + 1:]])), (" ".join(words), " ".join([*words[:5], "the", *words[5:]]))]
    table = spark.createDataFrame(rows, "a string, b string")
    near = fingerprints.likeness(fingerprints.chains(F.col("a")), fingerprints.chains(F.col("b")))
    assert table.agg(F.min(near)).first()[0] > 0.6


def test_next_document_is_found_across_blocks(docs):
    table, order = fingerprints.with_next(docs, block_docs=7)
    got = rows(table.withColumn("next", F.lag("text").over(order)).where("NOT _copy"))
    all_texts = texts(docs)
    assert {i: got[i]["next"] for i, _ in all_texts} == {i: all_texts[k - 1][1] for k, (i, _) in enumerate(all_texts)}


def test_blocks_stay_even_with_far_off_ids(spark):
    ids = spark.range(1000).select(F.when(F.col("id") == 999, 1 << 50).otherwise(F.col("id")).alias("doc_id"), F.lit("a").alias("text"))
    table, _ = fingerprints.with_next(ids, block_docs=100)
    sizes = [r["count"] for r in table.where("NOT _copy").groupBy("_block").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 150
