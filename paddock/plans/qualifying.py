"""Qualifying session times as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import clock_to_ms
from paddock.plans.feed_sql import CURRENT_QUALIFYING_CTE


def best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds, each entry's best and its number of
    timed sessions. Unreadable texts (NULL, empty, the unknown marker) give
    NULL and never fail."""
    ms = {q: clock_to_ms(q) for q in ("q1", "q2", "q3")}
    timed = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in ms.values()), F.lit(0))
    return qualifying.select(
        "qualify_id", "race_id", "driver_id",
        *(c.alias(f"{q}_ms") for q, c in ms.items()),
        F.least(*ms.values()).alias("best_ms"), timed.cast("int").alias("sessions"))


# Reference SQL (DuckDB dialect, feed tables as views under their names).

def _ms_sql(col: str) -> str:
    pattern = "'^(?:([0-9]+):)?([0-5][0-9])\\.([0-9]{3})$'"
    t = f"trim({col})"
    return (f"CASE WHEN regexp_matches({t}, {pattern}) THEN CAST("
            f"coalesce(TRY_CAST(nullif(regexp_extract({t}, {pattern}, 1), '') AS INTEGER), 0) * 60000"
            f" + CAST(regexp_extract({t}, {pattern}, 2) AS INTEGER) * 1000"
            f" + CAST(regexp_extract({t}, {pattern}, 3) AS INTEGER) AS INTEGER) END")


QUALIFYING_BEST_TIMES_SQL = "WITH" + CURRENT_QUALIFYING_CTE + f""",
ms AS (SELECT qualify_id, race_id, driver_id, {_ms_sql('q1')} AS q1_ms, {_ms_sql('q2')} AS q2_ms,
              {_ms_sql('q3')} AS q3_ms FROM current_qualifying)
SELECT *, CASE WHEN q1_ms IS NULL AND q2_ms IS NULL AND q3_ms IS NULL THEN NULL
               ELSE least(coalesce(q1_ms, 2147483647), coalesce(q2_ms, 2147483647),
                          coalesce(q3_ms, 2147483647)) END AS best_ms,
       CAST((q1_ms IS NOT NULL)::INTEGER + (q2_ms IS NOT NULL)::INTEGER + (q3_ms IS NOT NULL)::INTEGER
            AS INTEGER) AS sessions
FROM ms"""
