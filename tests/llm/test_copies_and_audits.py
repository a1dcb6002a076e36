"""Near-copy groups and the two audits, against brute-force versions."""

from __future__ import annotations

import random
import re
from itertools import permutations

from conftest import DOCS, sentence
from pyspark.sql import functions as F

from paddock.llm import filter_audit, links, minhash, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").encode().lower().decode())
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(n: int = 260) -> dict[int, str]:
    """Made-up copies of two texts with few to many changed, added or cut words."""
    rng, out = random.Random(11), {}
    bases = [sentence(rng, 60).split(), sentence(rng, 150).split()]
    for i in range(n):
        words = list(bases[i % 2])
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(3)] = rng.choice([[], ["new"], [f"x{rng.randrange(40)}"]])
        out[i + 1] = " ".join(words)
    return out


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in texts.items()], DOCS)


def groups_of(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_edited_copies_lose_no_link(spark, monkeypatch):
    texts, compared = edited_copies(), []
    across = links.across
    monkeypatch.setattr(links, "across", lambda *a: compared.append(across(*a)) or compared[-1])
    docs = table(spark, texts)
    for groups, width, percent in ((similar.similar_groups, 5, 75), (minhash.near_copies, 2, 80)):
        expected = brute_groups(texts, width, percent)
        assert groups_of(groups(docs)) == expected
        assert 20 < len(set(expected.values())) < 240
        assert compared[-1].count() < 16_770 / 3  # pairs of copies of one text


def test_near_copies_of_odd_rows(spark, docs, no_docs):
    twice = docs.unionByName(docs.where("doc_id % 2 = 0")).withColumn("band", F.lit(1)).withColumn("n_shingles", F.lit("clash"))
    expected = brute_groups({r["doc_id"]: r["text"] for r in docs.collect()}, 2, 80)
    got = minhash.near_copies(twice)
    assert groups_of(got) == expected
    assert got.where("kept != (doc_id = component_id)").count() == 0 and got.count() == twice.count()
    assert minhash.near_copies(no_docs).count() == 0


def test_pairs_at_the_threshold_stay_likely():
    rng, least = random.Random(3), minhash.least_matches()
    for _ in range(2000):
        matches = 0
        for needed in least:
            matches += sum(rng.random() < 0.8 for _ in range(minhash.BATCH))
            assert matches >= needed
    assert least[-1] > 0.55 * minhash.HASHES


def failures(texts: dict[int, str | None]) -> dict[int, str]:
    first: dict[str, int] = {}
    for i, t in sorted(texts.items()):
        first.setdefault(t or "", i)
    out = {}
    for i, t in texts.items():
        t = t or ""
        w = WORD.findall(t)
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] < i}
        out[i] = "".join(k for k, v in fails.items() if v)
    return out


def test_filter_audit_equals_running_every_order(spark, docs, no_docs):
    extra = [(1001, "A B C D # " * 60, None, "src0", 0), (1002, "A B C D # " * 60, None, None, 0), (1003, "UP " * 300, "en", "src1", 0)]
    all_docs = docs.unionByName(spark.createDataFrame(extra, DOCS)).withColumn("failed", F.lit("clash")).withColumn("part", F.lit("clash"))
    rows = {r["doc_id"]: r for r in all_docs.collect()}
    marks = {i: (i % 2, int(i % 3 == 0)) for i in rows if i % 5}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id bigint, quality int, toxic int")
    fails = failures({i: r["text"] for i, r in rows.items()})
    expected = {}
    for part in {r["source"] or "" for r in rows.values()}:
        own = [i for i, r in rows.items() if (r["source"] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                early = sum(f in fails[i] for i in own) - len(gone)
                left = [i for i in left if f not in fails[i]]
                total[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), early, sum(fails[i] == f for i in own), sum(marks.get(i, (0, 0))[0] for i in gone),
                    sum(marks.get(i, (0, 0))[1] for i in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = filter_audit.audit(all_docs, labels)
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == expected
    assert filter_audit.audit(no_docs, labels).count() == 0
