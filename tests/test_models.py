"""Learned models: held-out quality on the test season."""

from __future__ import annotations

from helpers import data_dir

from paddock import reports


def test_finish_model_beats_threshold_and_tracks_grid(spark):
    report = reports.finish_position_model_report(spark, data_dir("sf0.01"))
    assert report["model_spearman"] >= 0.3
    assert report["model_spearman"] >= report["grid_spearman"] - 0.05


def test_finish_model_scores_every_classified_2021_entry(spark):
    folder = data_dir("odd")
    st = reports.state(spark, folder)
    expected = {(r[0], r[1]) for r in st.race_results()
                .where("race_year = 2021 AND position IS NOT NULL").select("race_id", "driver_id").collect()}
    got = reports.finish_position_model(spark, folder)
    keys = [(r[0], r[1]) for r in got.select("race_id", "driver_id").collect()]
    assert len(keys) == len(set(keys)) and set(keys) == expected


def test_retirement_probabilities_are_probabilities(spark):
    rows = reports.retirement_classifier(spark, data_dir("sf0.01")).collect()
    assert rows and all(0.0 <= r["retire_probability"] <= 1.0 for r in rows)


def test_clusters_cover_every_driver(spark):
    folder = data_dir("sf0.01")
    clusters = reports.driver_clusters(spark, folder)
    drivers = reports.state(spark, folder).race_results().select("driver_id").distinct().count()
    assert clusters.count() == drivers
    assert clusters.select("cluster").distinct().count() <= 4
