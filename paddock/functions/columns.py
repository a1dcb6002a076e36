"""Scalar column expressions of the feed: names, ids, timestamps, scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes this two-character text for "unknown".
UNKNOWN = "\\N"

# Races per storage bucket of race-keyed tables (see race_bucket).
DEFAULT_BUCKET_WIDTH = 64

# Storage buckets that a race-keyed table has at most.
MAX_BUCKETS = 256


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, and no part is trimmed or
    normalised, so two spellings of one name stay different.
    """
    return F.concat(F.col(forename) if isinstance(forename, str) else forename,
                    F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def parse_id(text: Column | str) -> Column:
    """Id text, trimmed of spaces, as bigint; NULL when it is not an integer."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c).try_cast("bigint")


def race_start_utc(date: Column | str, time: Column | str) -> Column:
    """Race start from ``yyyy-MM-dd`` and ``HH:mm:ss`` texts, read as UTC.

    NULL when either part is NULL, the time is the unknown marker, or the
    text does not match the pattern (a time without seconds, for one). The
    explicit offset makes the result independent of the session time zone.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(d, F.lit(" "), t, F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xxx"))


_CLOCK = r"^(?:([0-9]+):)?([0-5][0-9])\.([0-9]{3})$"


def clock_to_ms(text: Column | str) -> Column:
    """``m:ss.fff`` or ``ss.fff`` lap/session text as integer milliseconds.

    The text is trimmed first. NULL, empty text, the unknown marker, any other
    text and times beyond the integer range give NULL; nothing raises.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    minutes = F.regexp_extract(c, _CLOCK, 1)
    seconds = F.regexp_extract(c, _CLOCK, 2).cast("int")
    fraction = F.regexp_extract(c, _CLOCK, 3).cast("int")
    value = (F.when(minutes == "", F.lit(0)).otherwise(minutes.try_cast("int")).cast("bigint") * 60000
             + seconds * 1000 + fraction)
    return F.when(c.rlike(_CLOCK), value).try_cast("int")


def position_points(position: Column | str) -> Column:
    """Era-independent score of a top-ten finish: 10 for a win down to 1."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(11) - p).cast("int")


def scored_decimal(points: Column | str) -> Column:
    """Score as decimal(14,2), so its sum is decimal(24,2) and its mean an
    exactly rounded decimal(18,6)."""
    p = F.col(points) if isinstance(points, str) else points
    return p.cast("decimal(14,2)")


def race_bucket(race_id: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Storage bucket of a race: consecutive race ids share one partition.

    A bucket is a function of the race id, so an upsert keyed by race can
    rewrite only the buckets its rows fall in. Numbers start again after
    ``MAX_BUCKETS``, so buckets and not their number grow with a long history:
    every write pays for each partition it touches.
    """
    r = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.pmod(F.floor(r / F.lit(width)), F.lit(MAX_BUCKETS)).cast("bigint")
