"""Graph jobs against brute-force computations in plain Python."""

from __future__ import annotations

import numpy as np
from helpers import data_dir, duck

from paddock import reports
from paddock.plans import graphs
from paddock.plans.feed_sql import RACE_RESULTS_SQL, RESULTS_SQL


def test_pagerank_matches_dense_power_iteration(spark):
    folder = data_dir("odd")
    rows = duck(folder).execute(RACE_RESULTS_SQL + " SELECT race_id, driver_id, position FROM race_results").fetchall()
    nodes = sorted({d for _, d, _ in rows})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_race: dict = {}
    for race, d, pos in rows:
        if pos is not None:
            by_race.setdefault(race, []).append((d, pos))
    for entries in by_race.values():
        for u, pu in entries:
            for v, pv in entries:
                if pv < pu:
                    w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = score[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += score[u] * w[u] / out[u]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - score).sum() < 1e-15:
            score = new
            break
        score = new
    got = dict(reports.driver_pagerank(spark, folder).collect())
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in nodes:
        assert abs(got[d] - score[index[d]]) < 1e-9


def test_components_match_union_find(spark):
    folder = data_dir("odd")
    rows = duck(folder).execute(RESULTS_SQL + " SELECT race_id, constructor_id, driver_id FROM current_results"
                                " WHERE driver_id IS NOT NULL").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict = {}
    for race, team, d in rows:
        find(d)
        if team is not None:
            groups.setdefault((race, team), []).append(d)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    expected = {d: (min(ms), len(ms)) for ms in comps.values() for d in ms}
    got = {r[0]: (r[1], r[2]) for r in reports.teammate_components(spark, folder).collect()}
    assert got == expected


def test_finishing_strengths_match_dense_mm(spark):
    folder = data_dir("odd")
    rows = duck(folder).execute(RACE_RESULTS_SQL + " SELECT race_id, driver_id, position FROM race_results"
                                " WHERE position IS NOT NULL").fetchall()
    races: dict = {}
    for race, d, pos in rows:
        races.setdefault(race, []).append((pos, d))
    orders = [[d for _, d in sorted(v)] for v in races.values() if len(v) >= 2]
    drivers = sorted({d for o in orders for d in o})
    idx = {d: i for i, d in enumerate(drivers)}
    wins = np.zeros(len(drivers))
    for o in orders:
        for d in o[:-1]:
            wins[idx[d]] += 1
    s = np.ones(len(drivers))
    for _ in range(3000):
        exposure = np.zeros(len(drivers))
        for o in orders:
            g = np.array([s[idx[d]] for d in o])
            left = np.cumsum(g[::-1])[::-1]
            inv = np.where(np.arange(len(o)) < len(o) - 1, 1.0 / left, 0.0)
            exp = np.cumsum(inv)
            for d, e in zip(o, exp):
                exposure[idx[d]] += e
        new = (wins + 1.0) / (exposure + 2.0 / (s + 1.0))
        new = new / np.exp(np.mean(np.log(new)))
        if np.max(np.abs(np.log(new / s))) < 1e-12:
            s = new
            break
        s = new
    got = {r["driver_id"]: r["strength"] for r in reports.bradley_terry_strengths(spark, folder)
           .where("era = 'overall'").collect()}
    assert set(got) == set(drivers)
    # The Spark fit stops on a per-step change, so it sits within a small
    # distance of the exact fixed point computed here.
    for d in drivers:
        assert abs(np.log(got[d] / s[idx[d]])) < 1e-3


def test_votes_for_a_driver_who_never_lost_count(spark):
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 3, 2)], "race_id int, driver_id int, position int")
    got = dict(graphs.driver_pagerank(rows).collect())
    assert abs(sum(got.values()) - 1) < 1e-9
    assert got[1] > got[2] and abs(got[2] - got[3]) < 1e-12
