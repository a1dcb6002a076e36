"""The state of every table after all drops, declared over the whole feed.

Loading drops one by one and upserting each (``paddock.plans.ingest`` and
``paddock.plans.refresh``) leaves, per key, the version of the latest drop
that delivered it. The same tables follow from one plan per table over the
full feed: shape every drop's rows, then keep the latest version per key.
Reports use these plans, so each is a single Spark job over the feed with
one shuffle per key and no intermediate writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import datasets
from paddock.operators import latest_per_key
from paddock.plans import presentation, shape
from paddock.sources.feed import Feed

# Race and driver: the grouping of most lap and stop statistics. Current laps
# and stops come out hash-partitioned by it, so those statistics reuse the
# partitioning instead of shuffling the largest table again.
RACE_DRIVER = ("race_id", "driver_id")


class FeedState:
    """Processed and presentation tables after all drops of a feed."""

    def __init__(self, feed: Feed):
        self.feed = feed

    # -- snapshots ---------------------------------------------------------
    def circuits(self) -> DataFrame:
        return shape.circuits(self.feed.table("circuits"))

    def races(self) -> DataFrame:
        return shape.races(self.feed.table("races"))

    def race_dates(self) -> DataFrame:
        """race_id, race_year and the date text races are ordered by."""
        return self.feed.table("races").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("date").alias("race_date_text"), F.col("circuitId").alias("circuit_id"))

    def constructors(self) -> DataFrame:
        return shape.constructors(self.feed.table("constructors"))

    def drivers(self) -> DataFrame:
        return shape.drivers(self.feed.table("drivers"))

    # -- per-race tables ---------------------------------------------------
    def drop_results(self) -> DataFrame:
        """Every drop's loadable result rows, with ``file_date``."""
        return shape.results(self.feed.table("results"), per=("file_date",), cluster=True)

    def results(self) -> DataFrame:
        """Processed results: one row per (result_id, race_id), latest drop."""
        return latest_per_key(self.drop_results(), datasets.RESULTS.keys)

    def lap_times(self) -> DataFrame:
        """Processed laps: one row per (race_id, driver_id, lap), latest drop."""
        laps = shape.renamed(self.feed.table("lap_times"), datasets.LAP_TIMES, ("file_date",))
        return latest_per_key(laps, datasets.LAP_TIMES.keys, cluster_by=RACE_DRIVER)

    def pit_stops(self) -> DataFrame:
        stops = shape.renamed(self.feed.table("pit_stops"), datasets.PIT_STOPS, ("file_date",))
        return latest_per_key(stops, datasets.PIT_STOPS.keys, cluster_by=RACE_DRIVER)

    def qualifying(self) -> DataFrame:
        q = shape.renamed(self.feed.table("qualifying"), datasets.QUALIFYING, ("file_date",))
        return latest_per_key(q, datasets.QUALIFYING.keys)

    # -- presentation ------------------------------------------------------
    def race_results(self) -> DataFrame:
        """One row per (race_id, driver_id): the joined row of the latest drop
        that delivered the pair with all four partners."""
        rows = presentation.race_result_rows(self.drop_results(), self.races(), self.circuits(),
                                             self.drivers(), self.constructors())
        return latest_per_key(rows, ("race_id", "driver_id"))

    def calculated_race_results(self) -> DataFrame:
        """Scored top-ten table as the drop-by-drop merge leaves it."""
        return presentation.merged_scores(presentation.scored_rows(self.drop_results(), self.races(), self.drivers(), self.constructors()))

    def driver_standings(self) -> DataFrame:
        return presentation.driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return presentation.constructor_standings(self.race_results())

