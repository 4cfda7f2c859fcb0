"""Date and hour expressions.

Play times are zone-less wall-clock values (TIMESTAMP_NTZ). The hour key is built by arithmetic
on calendar fields, never through a formatted string, so no session time zone or daylight-saving
rule can move a play to another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_GRID = 25  # midnight to the next midnight, both ends included


def release_date(raw: Column) -> Column:
    """Release text at day or year precision to a date; anything else becomes null.

    Exactly 10 characters are read strictly as yyyy-MM-dd (impossible days give null), exactly
    four digits become January 1 of that year, and month precision, empty text or other layouts
    give null. Text is not trimmed.
    """
    length = F.length(raw)
    return (F.when(length == 10, F.try_to_date(raw, "yyyy-MM-dd"))
            .when((length == 4) & raw.rlike("^[0-9]{4}$"),
                  F.try_to_date(F.concat(raw, F.lit("-01-01")), "yyyy-MM-dd")))


def release_outcome(raw: Column) -> Column:
    """What normalisation does to a release text: 'kept', 'year_completed' or 'nulled'."""
    length = F.length(raw)
    return (F.when((length == 10) & F.try_to_date(raw, "yyyy-MM-dd").isNotNull(), F.lit("kept"))
            .when((length == 4) & raw.rlike("^[0-9]{4}$"), F.lit("year_completed"))
            .otherwise(F.lit("nulled")))


def hour_key(ts: Column) -> Column:
    """year*1000000 + month*10000 + day*100 + hour of a wall-clock timestamp, as BIGINT."""
    return (F.year(ts).cast("bigint") * 1000000 + F.month(ts).cast("bigint") * 10000
            + F.dayofmonth(ts).cast("bigint") * 100 + F.hour(ts).cast("bigint"))


def hour_key_parts(date_id: Column) -> list[Column]:
    """year, month, day_numerical and hour recovered from an hour key."""
    return [
        (date_id / 1000000).cast("int").alias("year"),
        ((date_id / 10000).cast("bigint") % 100).cast("int").alias("month"),
        ((date_id / 100).cast("bigint") % 100).cast("int").alias("day_numerical"),
        (date_id % 100).cast("int").alias("hour"),
    ]


def hour_key_date(date_id: Column) -> Column:
    """The calendar date of an hour key."""
    return F.make_date((date_id / 1000000).cast("int"), ((date_id / 10000).cast("bigint") % 100).cast("int"),
                       ((date_id / 100).cast("bigint") % 100).cast("int"))


def time_parts(ts: Column) -> list[Column]:
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day_numerical"),
        F.hour(ts).alias("hour"),
    ]


def day_start(day: Column) -> Column:
    """Midnight at the start of a date, as a zone-less timestamp."""
    return day.cast("timestamp_ntz")


def plus_hours(ts: Column, hours: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), hours.cast("int"))
