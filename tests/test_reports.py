"""Reports over the whole-feed state against reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_dir, duck, spark_rows

from paddock import reports
from paddock.plans import careers, laps, presentation, progress, quality, qualifying, records, teammates

CASES = [
    ("qualifying_vs_finish", careers.QUALIFYING_VS_FINISH_SQL),
    ("driver_career_summary", careers.DRIVER_CAREER_SUMMARY_SQL),
    ("constructor_career_summary", careers.CONSTRUCTOR_CAREER_SUMMARY_SQL),
    ("circuit_winners", careers.CIRCUIT_WINNERS_SQL),
    ("nationality_wins", careers.NATIONALITY_WINS_SQL),
    ("grid_win_rates", careers.GRID_WIN_RATES_SQL),
    ("retirement_rates", careers.RETIREMENT_RATES_SQL),
    ("fastest_laps_per_race", laps.FASTEST_LAPS_PER_RACE_SQL),
    ("driver_race_pace", laps.DRIVER_RACE_PACE_SQL),
    ("lap_position_changes", laps.LAP_POSITION_CHANGES_SQL),
    ("laps_led", laps.LAPS_LED_SQL),
    ("clean_lap_pace", laps.CLEAN_LAP_PACE_SQL),
    ("lap_total_check", laps.LAP_TOTAL_CHECK_SQL),
    ("lap_gap_to_leader", laps.LAP_GAP_TO_LEADER_SQL),
    ("stint_analysis", laps.STINT_ANALYSIS_SQL),
    ("pit_stop_team_season", laps.PIT_STOP_TEAM_SEASON_SQL),
    ("pit_strategy_per_race", laps.PIT_STRATEGY_PER_RACE_SQL),
    ("constructor_pit_efficiency", laps.CONSTRUCTOR_PIT_EFFICIENCY_SQL),
    ("pit_stop_outliers", laps.PIT_STOP_OUTLIERS_SQL),
    ("qualifying_best_times", qualifying.QUALIFYING_BEST_TIMES_SQL),
    ("teammate_head_to_head", teammates.TEAMMATE_HEAD_TO_HEAD_SQL),
    ("teammate_qualifying", teammates.TEAMMATE_QUALIFYING_SQL),
    ("points_progression", progress.POINTS_PROGRESSION_SQL),
    ("championship_leader_by_round", progress.CHAMPIONSHIP_LEADER_BY_ROUND_SQL),
    ("season_rank_progression", progress.SEASON_RANK_PROGRESSION_SQL),
    ("season_points_gap", progress.SEASON_POINTS_GAP_SQL),
    ("driver_win_streaks", records.DRIVER_WIN_STREAKS_SQL),
    ("circuit_lap_records", records.CIRCUIT_LAP_RECORDS_SQL),
    ("circuit_pit_loss", laps.CIRCUIT_PIT_LOSS_SQL),
    ("neutralised_periods", laps.NEUTRALISED_PERIODS_SQL),
    ("result_versions", records.RESULT_VERSIONS_SQL),
    ("race_integrity_report", quality.RACE_INTEGRITY_REPORT_SQL),
    ("driver_name_conflicts", quality.DRIVER_NAME_CONFLICTS_SQL),
    ("scored_results_listing", presentation.SCORED_RESULTS_LISTING_SQL),
    ("orphan_results_report", quality.ORPHAN_RESULTS_REPORT_SQL),
    ("quarantine_bad_rows", quality.QUARANTINE_BAD_ROWS_SQL),
    ("driver_standings_state", presentation.DRIVER_STANDINGS_SQL),
]


@pytest.mark.parametrize("feed", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, feed, name, sql):
    folder = data_dir(feed)
    actual = getattr(reports, name)(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(spark_rows(actual), expected)


@pytest.mark.parametrize("feed", ["odd", "sf0.01"])
def test_state_tables_match_reference_sql(spark, feed):
    folder = data_dir(feed)
    st = reports.state(spark, folder)
    con = duck(folder)
    rr_cols = ["race_id", "race_year", "race_name", "circuit_location", "driver_id", "driver_name",
               "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
               "points", "position", "file_date"]
    assert_same_rows(spark_rows(st.race_results().select(*rr_cols)),
                     con.execute(presentation.RACE_RESULTS_TABLE_SQL).fetchall())
    calc_cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                 "calculated_points"]
    assert_same_rows(spark_rows(st.calculated_race_results().select(*calc_cols)),
                     con.execute(presentation.CALCULATED_RACE_RESULTS_TABLE_SQL).fetchall())
    assert_same_rows(spark_rows(st.constructor_standings()),
                     con.execute(presentation.CONSTRUCTOR_STANDINGS_SQL).fetchall())


def test_approximate_distinct_drivers(spark):
    folder = data_dir("sf0.01")
    actual = {r[0]: (r[1], r[2]) for r in reports.approx_distinct_drivers_per_season(spark, folder).collect()}
    exact = dict(((r[0], (r[1], r[2])) for r in duck(folder).execute(
        "WITH" + _rr() + " SELECT race_year, count(DISTINCT driver_id), count(*) FROM race_results"
        " GROUP BY race_year").fetchall()))
    assert actual.keys() == exact.keys()
    for year, (approx, starts) in actual.items():
        n, s = exact[year]
        assert starts == s
        assert approx == n if n < 100 else abs(approx - n) <= 0.05 * n


def _rr() -> str:
    from paddock.plans.feed_sql import RACE_RESULTS_SQL
    return RACE_RESULTS_SQL[len("WITH"):]


def test_lap_time_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r["circuit_id"]: r for r in reports.approx_lap_time_quantiles(spark, folder).collect()}
    from paddock.plans.feed_sql import CURRENT_LAPS_CTE
    con = duck(folder)
    rows = con.execute("WITH" + CURRENT_LAPS_CTE + """
        SELECT ra.circuitId, list(l.milliseconds ORDER BY l.milliseconds)
        FROM current_laps l JOIN races ra ON l.race_id = ra.raceId
        WHERE l.milliseconds IS NOT NULL GROUP BY ra.circuitId""").fetchall()
    assert len(rows) == len(got)
    for circuit, values in rows:
        n = len(values)
        r = got[circuit]
        assert r["laps"] == n
        for q, col in ((0.1, "p10_ms"), (0.5, "p50_ms"), (0.9, "p90_ms")):
            v = r[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_lap_drivers(spark):
    folder = data_dir("odd")
    from paddock.plans.feed_sql import CURRENT_LAPS_CTE
    counts = dict(duck(folder).execute(
        "WITH" + CURRENT_LAPS_CTE + " SELECT driver_id, count(*) FROM current_laps GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = dict(spark_rows(reports.heavy_lap_drivers(spark, folder)))
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.001 * n
