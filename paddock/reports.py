"""Report entry points: each takes (spark, feed_dir) and returns a DataFrame.

``feed_dir`` holds the feed as Parquet tables (``<feed_dir>/<name>.parquet``,
per-race tables with a ``file_date`` column). Each report reads the state of
the feed after all its drops (``paddock.plans.state``) and builds one lazy
Spark plan; nothing is collected. Run one from the command line with
``python -m paddock <report> <feed_dir>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import datasets
from paddock.plans import (analysis, careers, graphs, laps, models, presentation, progress, quality,
                           qualifying, records, teammates)
from paddock.plans.state import FeedState
from paddock.sources.feed import Feed


def state(spark: SparkSession, feed_dir: str) -> FeedState:
    return FeedState(Feed(spark, feed_dir))


def _scored(spark: SparkSession, feed_dir: str) -> DataFrame:
    return state(spark, feed_dir).calculated_race_results()


# -- dominance ---------------------------------------------------------------

def dominant_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers with at least 50 scored finishes, best average score first."""
    return analysis.dominant_drivers(_scored(spark, feed_dir))


def dominant_drivers_era(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dominant drivers of seasons 2010 to 2023, the minimum counted inside."""
    return analysis.dominant_drivers_era(_scored(spark, feed_dir))


def dominant_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Teams with at least 100 scored finishes, best average score first."""
    return analysis.dominant_teams(_scored(spark, feed_dir))


def dominant_teams_era(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dominant teams of seasons 2001 to 2011, the minimum counted inside."""
    return analysis.dominant_teams_era(_scored(spark, feed_dir))


def ranked_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dominant drivers with a gapped rank by decimal average."""
    return analysis.ranked_drivers(_scored(spark, feed_dir))


def ranked_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Teams with at least 100 scored finishes, gapped rank by decimal average."""
    return analysis.ranked_teams(_scored(spark, feed_dir))


def driver_season_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season and driver name: scored finishes, total and mean score."""
    return analysis.driver_season_trend(_scored(spark, feed_dir))


def team_season_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per season and team name: scored finishes, total and mean score."""
    return analysis.team_season_trend(_scored(spark, feed_dir))


def top_driver_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season trend rows of the drivers ranked ten or better, ties kept."""
    return analysis.top_driver_trend(_scored(spark, feed_dir))


def top_team_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season trend rows of the teams ranked five or better, ties kept."""
    return analysis.top_team_trend(_scored(spark, feed_dir))


# -- careers and race statistics -------------------------------------------------

def _race_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    return state(spark, feed_dir).race_results()


def qualifying_vs_finish(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Places gained or lost between grid and finish."""
    return careers.qualifying_vs_finish(_race_results(spark, feed_dir))


def driver_career_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seasons, starts, wins, podiums, poles and points per driver."""
    return careers.driver_career_summary(_race_results(spark, feed_dir))


def constructor_career_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seasons, entries, wins, podiums and points per team name."""
    return careers.constructor_career_summary(_race_results(spark, feed_dir))


def circuit_winners(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Wins per circuit and driver."""
    st = state(spark, feed_dir)
    return careers.circuit_winners(st.race_results(), st.races())


def nationality_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers, starts, wins and podiums per driver nationality."""
    return careers.nationality_wins(_race_results(spark, feed_dir))


def grid_win_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Starts, wins and win rate per starting slot."""
    return careers.grid_win_rates(_race_results(spark, feed_dir))


def retirement_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Entries, retirements and retirement share per season and team."""
    st = state(spark, feed_dir)
    return careers.retirement_rates(st.results(), st.races(), st.constructors())


def approx_distinct_drivers_per_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate distinct drivers and exact starts per season."""
    return careers.distinct_drivers_per_season(_race_results(spark, feed_dir))


def driver_standings_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Season driver standings after all drops, computed in one plan."""
    return state(spark, feed_dir).driver_standings()


def race_classification(spark: SparkSession, feed_dir: str, race_year: int | None = None,
                        race_name: str | None = None) -> DataFrame:
    """One named race's results in one season, highest points first.

    Without arguments, the race of the feed's first result is listed; one
    argument alone is an error, as it names no race.
    """
    if (race_year is None) != (race_name is None):
        raise ValueError("race_year and race_name go together")
    rr = _race_results(spark, feed_dir)
    if race_year is None:
        first = rr.agg(F.min_by(F.struct("race_year", "race_name"), "race_id").alias("r")).first()["r"]
        race_year, race_name = first["race_year"], first["race_name"]
    return presentation.race_classification(rr, race_year, race_name)


def scored_results_listing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All top-ten finishes with season, team, driver and score, best first."""
    st = state(spark, feed_dir)
    rows = presentation.listing_rows(st.results(), st.races(), st.circuits(), st.drivers(),
                                     st.constructors())
    return rows.orderBy(F.col("calculated_points").desc())


def orphan_results_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Processed results that lack a race, circuit, driver or constructor."""
    st = state(spark, feed_dir)
    return quality.orphan_results(st.results(), st.races(), st.circuits(), st.drivers(),
                                  st.constructors())


def quarantine_bad_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw result rows that cannot be loaded, with the reason."""
    return quality.quarantine_bad_rows(Feed(spark, feed_dir).table("results"))


def raw_null_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows, NULLs and unknown markers per raw column and drop."""
    feed = Feed(spark, feed_dir)
    return quality.raw_null_profile({d.name: feed.table(d.name) for d in datasets.ALL})


# -- laps and pit stops -------------------------------------------------------

def _laps(spark: SparkSession, feed_dir: str) -> DataFrame:
    return state(spark, feed_dir).lap_times()


def fastest_laps_per_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each race's fastest lap and who set it."""
    return laps.fastest_laps_per_race(_laps(spark, feed_dir))


def driver_race_pace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Laps, best, mean and spread of lap times per race and driver."""
    return laps.driver_race_pace(_laps(spark, feed_dir))


def lap_position_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Laps gained and lost, and net change, per race and driver."""
    return laps.lap_position_changes(_laps(spark, feed_dir))


def laps_led(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Laps led per race and driver."""
    return laps.laps_led(_laps(spark, feed_dir))


def clean_lap_pace(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean lap time without lap 1 and pit in- and out-laps."""
    st = state(spark, feed_dir)
    return laps.clean_lap_pace(st.lap_times(), st.pit_stops())


def lap_total_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summed lap times against each timed result's race time."""
    st = state(spark, feed_dir)
    return laps.lap_total_check(st.lap_times(), st.results())


def lap_gap_to_leader(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Elapsed time and gap to the leader per race, driver and lap."""
    return laps.lap_gap_to_leader(_laps(spark, feed_dir))


def stint_analysis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stints between pit stops with their length and pace."""
    st = state(spark, feed_dir)
    return laps.stint_analysis(st.lap_times(), st.pit_stops())


def pit_stop_team_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops, mean and best stop time per season and team."""
    st = state(spark, feed_dir)
    return laps.pit_stop_team_season(st.pit_stops(), st.race_results())


def constructor_pit_efficiency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Median stop time and share of slow stops per season and team."""
    st = state(spark, feed_dir)
    return laps.constructor_pit_efficiency(st.pit_stops(), st.race_results())


def pit_strategy_per_race(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops, pit time and stop laps per race and driver."""
    return laps.pit_strategy_per_race(state(spark, feed_dir).pit_stops())


def approx_lap_time_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit."""
    st = state(spark, feed_dir)
    return laps.approx_lap_time_quantiles(st.lap_times(), st.races())


def heavy_lap_drivers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers holding at least one percent of all timed laps."""
    return laps.heavy_lap_drivers(_laps(spark, feed_dir))


def pit_stop_outliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops slower than three times their season's median stop."""
    st = state(spark, feed_dir)
    return laps.pit_stop_outliers(st.pit_stops(), st.races())


def qualifying_best_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Qualifying session times in milliseconds and each entry's best."""
    return qualifying.best_times(state(spark, feed_dir).qualifying())


def teammate_qualifying(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Who out-qualified whom among teammates, per season."""
    st = state(spark, feed_dir)
    return teammates.head_to_head(st.qualifying(), st.races())


def teammate_head_to_head(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Who finished ahead of whom among teammates, per season."""
    st = state(spark, feed_dir)
    return teammates.head_to_head(st.results(), st.races())


# -- season progress ------------------------------------------------------------

def points_progression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cumulative points after every race of a season."""
    st = state(spark, feed_dir)
    return progress.points_progression(st.race_results(), st.race_dates())


def championship_leader_by_round(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The championship leader or leaders after every race."""
    st = state(spark, feed_dir)
    return progress.championship_leader_by_round(st.race_results(), st.race_dates())


def season_rank_progression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each entrant's championship rank right after each race they started."""
    st = state(spark, feed_dir)
    return progress.season_rank_progression(st.race_results(), st.race_dates())


def season_points_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The championship leader's points lead after every race."""
    st = state(spark, feed_dir)
    return progress.season_points_gap(st.race_results(), st.race_dates())


# -- histories and integrity -------------------------------------------------------

def driver_win_streaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each winning driver's longest run of consecutive wins."""
    st = state(spark, feed_dir)
    return records.driver_win_streaks(st.race_results(), st.race_dates())


def circuit_lap_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every lap that set a circuit's lap record, and the record before it."""
    st = state(spark, feed_dir)
    return records.circuit_lap_records(st.lap_times(), st.race_dates())


def circuit_pit_loss(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Race time that a pit stop costs, per circuit and season."""
    st = state(spark, feed_dir)
    return laps.circuit_pit_loss(st.lap_times(), st.pit_stops(), st.races())


def neutralised_periods(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Periods of each race in which the whole field was slowed down."""
    return laps.neutralised_periods(_laps(spark, feed_dir))


def result_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of each result with the drops between which it held."""
    return records.result_versions(state(spark, feed_dir).drop_results())


def race_integrity_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Races whose stored classification looks wrong."""
    return quality.race_integrity(state(spark, feed_dir).results())


def driver_name_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drivers whom rankings by name merge or split."""
    st = state(spark, feed_dir)
    return quality.driver_name_conflicts(st.drivers(), st.calculated_race_results())


# -- graphs ----------------------------------------------------------------------

def driver_pagerank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """PageRank of drivers from who finished ahead of whom."""
    return graphs.driver_pagerank(_race_results(spark, feed_dir))


def teammate_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Connected groups of drivers linked by sharing a team in a race."""
    return graphs.teammate_components(state(spark, feed_dir).results())


# -- models ----------------------------------------------------------------------

def finish_position_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predicted finishing order of the 2021 races from pre-race information."""
    st = state(spark, feed_dir)
    return models.finish_position_model(st.race_results(), st.qualifying())


def finish_position_model_report(spark: SparkSession, feed_dir: str) -> dict[str, float]:
    """Test-season Spearman correlation of the model and of the grid alone."""
    st = state(spark, feed_dir)
    rr = st.race_results()
    test = rr.where((F.col("race_year") == models.TEST_SEASON) & F.col("position").isNotNull())
    model = models.mean_race_spearman(models.finish_position_model(rr, st.qualifying()),
                                      "predicted_score", test)
    grid = models.mean_race_spearman(test.select("race_id", "driver_id", "grid"), "grid", test)
    return {"model_spearman": model, "grid_spearman": grid}


def retirement_classifier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Probability that a 2021 entry retires, from pre-race information."""
    st = state(spark, feed_dir)
    return models.retirement_classifier(st.race_results(), st.qualifying())


def driver_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Career archetypes of drivers by k-means."""
    return models.driver_clusters(_race_results(spark, feed_dir))


def bradley_terry_strengths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Driver strengths explaining finishing orders, overall and per decade."""
    return graphs.finishing_strengths(_race_results(spark, feed_dir))
