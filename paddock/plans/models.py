"""Learned models over race results, trained with Spark ML.

Features use only what is known before a race starts: the starting grid,
qualifying, and each driver's and team's results in earlier seasons. Earlier
form is aggregated per (driver, season) first, a table with one row per
driver and season, and only then accumulated over seasons, so a driver with
a huge share of rows costs one partial aggregate, not one oversized window.
Models train on seasons before the test season and score that season.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEST_SEASON = 2021


def _earlier_seasons(per_season: DataFrame, key: str, cols: dict[str, Column]) -> DataFrame:
    """Accumulate per-season sums over all earlier seasons of ``key``."""
    w = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per_season.select(key, "race_year", *[expr.over(w).alias(name) for name, expr in cols.items()])


def form_features(race_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per race result: the driver's and the team's record before the season.

    Averages are NULL for a debut; the model fills them with neutral values.
    """
    rows = race_results.select(
        "race_year", "driver_id", "team", "position",
        F.col("points").cast("double").alias("points"),
        (F.col("position").isNull()).cast("int").alias("dnf"))
    by_driver = rows.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("starts"), F.sum("position").alias("pos_sum"),
        F.count("position").alias("pos_n"), F.sum("points").alias("pts"), F.sum("dnf").alias("dnfs"))
    driver_prior = _earlier_seasons(by_driver, "driver_id", {
        "d_starts": F.sum("starts"), "d_pos_sum": F.sum("pos_sum"), "d_pos_n": F.sum("pos_n"),
        "d_pts": F.sum("pts"), "d_dnfs": F.sum("dnfs")})
    by_team = rows.groupBy("team", "race_year").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("position").alias("pos_sum"),
        F.count("position").alias("pos_n"), F.sum("dnf").alias("dnfs"))
    team_prior = _earlier_seasons(by_team.where(F.col("team").isNotNull()), "team", {
        "t_entries": F.sum("entries"), "t_pos_sum": F.sum("pos_sum"), "t_pos_n": F.sum("pos_n"),
        "t_dnfs": F.sum("dnfs")})
    return (driver_prior.select(
                "driver_id", "race_year",
                (F.col("d_pos_sum") / F.col("d_pos_n")).alias("driver_avg_finish"),
                (F.col("d_pts") / F.col("d_starts")).alias("driver_points_rate"),
                (F.col("d_dnfs") / F.col("d_starts")).alias("driver_dnf_rate"),
                F.coalesce(F.col("d_starts"), F.lit(0)).alias("driver_prior_starts")),
            team_prior.select(
                "team", "race_year",
                (F.col("t_pos_sum") / F.col("t_pos_n")).alias("team_avg_finish"),
                (F.col("t_dnfs") / F.col("t_entries")).alias("team_dnf_rate")))


def pre_race_features(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Race results with grid, qualifying place and earlier-season form."""
    driver_form, team_form = form_features(race_results)
    quali = (qualifying.groupBy("race_id", "driver_id")
                       .agg(F.min("position").alias("quali_position")))
    # Missing values become neutral numbers: a pit-lane start (grid 0) or
    # missing grid counts as a back-of-grid start.
    base = race_results.select("race_id", "driver_id", "race_year", "team", "grid", "position")
    return (base.join(quali, ["race_id", "driver_id"], "left")
                .join(driver_form, ["driver_id", "race_year"], "left")
                .join(team_form, ["team", "race_year"], "left")
                .withColumn("start_slot", F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(30)))
                .withColumn("quali_slot", F.coalesce(F.col("quali_position"), F.col("start_slot")))
                .fillna({"driver_avg_finish": 12.0, "driver_points_rate": 0.0, "driver_dnf_rate": 0.3,
                         "team_avg_finish": 12.0, "team_dnf_rate": 0.3}))


FINISH_FEATURES = ["start_slot", "quali_slot", "driver_avg_finish", "driver_points_rate",
                   "driver_dnf_rate", "driver_prior_starts", "team_avg_finish"]


def finish_position_model(race_results: DataFrame, qualifying: DataFrame,
                          test_season: int = TEST_SEASON, seed: int = 7) -> DataFrame:
    """Predicted finishing score (lower means expected ahead) for every
    classified entry of the test season, from a gradient-boosted regressor
    trained on classified entries of earlier seasons."""
    data = pre_race_features(race_results, qualifying).where(F.col("position").isNotNull())
    train = data.where(F.col("race_year") < test_season)
    test = data.where(F.col("race_year") == test_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FINISH_FEATURES, outputCol="features"),
        GBTRegressor(labelCol="position", featuresCol="features", maxIter=30, maxDepth=4, seed=seed),
    ]).fit(train.withColumn("position", F.col("position").cast("double")))
    return model.transform(test).select("race_id", "driver_id", F.col("prediction").alias("predicted_score"))


def mean_race_spearman(scored: DataFrame, score_col: str, truth: DataFrame, min_rows: int = 5) -> float:
    """Spearman correlation between a score and the finishing position,
    computed per race on average ranks and averaged over races with at least
    ``min_rows`` rows. Windows run per race."""
    rows = scored.join(truth.select("race_id", "driver_id", "position"), ["race_id", "driver_id"])
    per_race = Window.partitionBy("race_id")

    def avg_rank(col: str) -> Column:
        lower = F.rank().over(per_race.orderBy(col))
        ties = F.count(F.lit(1)).over(Window.partitionBy("race_id", col))
        return lower + (ties - 1) / 2.0

    ranked = (rows.withColumn("_rs", avg_rank(score_col)).withColumn("_rp", avg_rank("position"))
                  .withColumn("_n", F.count(F.lit(1)).over(per_race)))
    corr = (ranked.where(F.col("_n") >= min_rows).groupBy("race_id")
                  .agg(F.corr("_rs", "_rp").alias("rho")))
    return corr.agg(F.avg(F.coalesce("rho", F.lit(0.0)))).first()[0]


RETIREMENT_FEATURES = ["start_slot", "quali_slot", "driver_dnf_rate", "team_dnf_rate",
                       "driver_prior_starts", "team_avg_finish"]


def retirement_classifier(race_results: DataFrame, qualifying: DataFrame,
                          test_season: int = TEST_SEASON) -> DataFrame:
    """Probability that an entry of the test season does not reach a
    classified finish (no position), from a logistic regression trained on
    earlier seasons."""
    data = (pre_race_features(race_results, qualifying)
            .withColumn("retired", F.col("position").isNull().cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RETIREMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="retired", featuresCol="features", maxIter=50),
    ]).fit(data.where(F.col("race_year") < test_season))
    return (model.transform(data.where(F.col("race_year") == test_season))
                 .select("race_id", "driver_id", "retired",
                         vector_to_array("probability")[1].alias("retire_probability")))


CAREER_FEATURES = ["starts", "win_rate", "points_rate", "retirement_rate"]


def driver_clusters(race_results: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Career archetypes: k-means on standardised starts, win rate, points
    per start and retirement rate; one row per driver."""
    careers = race_results.groupBy("driver_id").agg(
        F.count(F.lit(1)).cast("double").alias("starts"),
        (F.count(F.when(F.col("position") == 1, True)) / F.count(F.lit(1))).alias("win_rate"),
        (F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)) / F.count(F.lit(1))).alias("points_rate"),
        (F.count(F.when(F.col("position").isNull(), True)) / F.count(F.lit(1))).alias("retirement_rate"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CAREER_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(careers)
    return model.transform(careers).select("driver_id", "cluster", *CAREER_FEATURES)
