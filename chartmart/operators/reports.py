"""Reports over the fact table and the received plays.

Aggregations pre-aggregate map-side before they shuffle, so the hot song (a tenth of all plays)
reaches the reducers as one partial row per task. Exact distinct counts are planned by Spark as
a two-level aggregate keyed first by (group, listener), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartmart.functions.dates import hour_key_date
from chartmart.functions.text import normalize_country, normalize_gender
from chartmart.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, skew_split_join

TOP_N = 10
# Relative standard deviation asked of the HyperLogLog++ listener estimate.
LISTENER_ESTIMATE_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the listeners counted.
QUANTILE_ACCURACY = 10_000
# Songs that the frequent-items sketch of a date tracks; its error is about 3.5 / 10,000 of the plays at most.
TRACKED_SONGS = 10_000


def song_daily_plays(facts: DataFrame) -> DataFrame:
    return facts.groupBy("run_date", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def top_songs_by_plays(facts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` most played songs per batch date, ties by song id.

    Ranking runs on the per-(date, song) totals, so each date's window holds its charted songs,
    not its plays.
    """
    daily = facts.groupBy("run_date", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("run_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("run_date", "rank", "song_id", "plays")


def artist_play_totals(facts: DataFrame) -> DataFrame:
    """Plays, listeners and songs per artist. Facts are first reduced to one row per artist, listener
    and song, as two distinct counts in one aggregate would multiply every row that they read."""
    reduced = facts.groupBy("artist_id", "user_id", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("played_at_id").alias("first_hour"), F.max("played_at_id").alias("last_hour"))
    return reduced.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
        F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))


def album_play_totals(facts: DataFrame, albums: DataFrame) -> DataFrame:
    totals = facts.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    return totals.join(albums.select("album_id", "album_name", "album_release_date"), "album_id").select(
        "album_id", "album_name", "album_release_date", "plays", "listeners")


def hourly_play_profile(facts: DataFrame) -> DataFrame:
    per_hour = facts.groupBy((F.col("played_at_id") % 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"))
    # The share's denominator is a window over the aggregated rows: at most 24, one per hour.
    total = F.sum("plays").over(Window.partitionBy())
    return per_hour.select("hour", "plays", (F.col("plays") / total).cast("double").alias("share"))


def distinct_listeners_per_song(facts: DataFrame) -> DataFrame:
    return facts.groupBy("song_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))


def approx_distinct_listeners_per_song(facts: DataFrame, rsd: float = LISTENER_ESTIMATE_RSD) -> DataFrame:
    """HyperLogLog++ listener estimate per song: fixed-size sketches merge map-side, no
    (song, listener) shuffle."""
    return facts.groupBy("song_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("listeners_estimate"),
        F.count(F.lit(1)).alias("plays"))


def _listener_attribute_share(facts: DataFrame, listeners: DataFrame, attribute: str, normalize,
                              name: str) -> DataFrame:
    """Facts and listeners by a normalised listener attribute, with each class's share of plays.

    Facts are first reduced to one row per listener, so the listener join moves one row per
    user instead of one per play; a heavy listener costs no more than a light one. Plays whose
    listener is unknown or missing from the listener table fall in 'unknown'.
    """
    per_user = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    attrs = listeners.select("user_id", attribute).dropDuplicates(["user_id"])
    joined = per_user.join(attrs, "user_id", "left")
    value = F.when(F.col("user_id").isNull(), F.lit("unknown")).otherwise(normalize(F.col(attribute)))
    grouped = joined.groupBy(value.alias(name)).agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count("user_id").alias("listeners"))
    # The share's denominator is a window over the aggregated rows: one per attribute class.
    total = F.sum("plays").over(Window.partitionBy())
    return grouped.select(name, "plays", "listeners", (F.col("plays") / total).cast("double").alias("share"))


def gender_play_share(facts: DataFrame, listeners: DataFrame) -> DataFrame:
    """Facts and listeners by normalised listener gender."""
    return _listener_attribute_share(facts, listeners, "gender", normalize_gender, "gender")


def country_play_share(facts: DataFrame, listeners: DataFrame) -> DataFrame:
    """Facts and listeners by normalised listener country."""
    return _listener_attribute_share(facts, listeners, "country", normalize_country, "country")


def approx_listener_play_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per batch date, p50/p90/p99 of plays per listener from a mergeable quantile sketch;
    every reported value is an observed count."""
    per_user = plays.where(F.col("user_id").isNotNull()).groupBy("run_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("run_date").agg(F.count(F.lit(1)).alias("listeners"), q.alias("_q")).select(
        "run_date", "listeners", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))


def approx_top_songs_per_day(plays: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """About the ``top_n`` most played songs per batch date from received plays, in bounded memory.

    A frequent-items sketch tracks ``TRACKED_SONGS`` songs a date, whatever the number of songs; sketches merge
    map-side. An estimate is never under the true count, and over it by less than a thousandth of the date's plays.
    """
    top = F.expr(f"approx_top_k(song_id, {top_n}, {TRACKED_SONGS})")
    daily = plays.where(F.col("song_id").isNotNull()).groupBy("run_date").agg(top.alias("_top"))
    ordered = F.array_sort(F.transform("_top", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("song_id"))))
    return daily.select("run_date", F.posexplode(ordered).alias("_place", "_song")).select(
        "run_date", (F.col("_place") + 1).alias("rank"), "_song.song_id", (-F.col("_song.less")).alias("plays_estimate"))


def release_age_years(played_on, released_on):
    """Whole years from an album's release date to the day it was played; negative when the
    play came before the release date, null when the release date is unknown."""
    before_anniversary = (F.month(played_on) * 100 + F.dayofmonth(played_on)) < (
        F.month(released_on) * 100 + F.dayofmonth(released_on))
    return (F.year(played_on) - F.year(released_on) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def song_release_age(facts: DataFrame, albums: DataFrame, album_bound: int | None = None) -> DataFrame:
    """Loaded plays, listeners and albums by the album's age in whole years at play time.

    Play time is the recorded one, so a play from a reset device clock (1970) shows a negative
    age; albums without a usable release date form the null age.

    The album dimension (bounded by the run snapshot rows) is broadcast within its bound, so the
    facts are never shuffled for the lookup; above it, the hit albums are split over buckets; the aggregate is keyed by a few dozen ages and
    combines map-side, and listeners are counted distinct per age as a two-level aggregate.
    """
    dim = albums.select("album_id", "album_release_date")
    if album_bound is not None and album_bound <= BROADCAST_MAX_ROWS:
        dated = facts.join(bounded_broadcast(dim, album_bound), "album_id", "left")
    else:
        dated = skew_split_join(facts, dim, "album_id", "left")
    age = release_age_years(hour_key_date(F.col("played_at_id")), F.col("album_release_date"))
    return dated.groupBy(age.alias("age_years")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("album_id").alias("albums"))
