"""Declared schemas: the chart response JSON, the run snapshot and the mart tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ARTIST = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
])

ALBUM = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("release_date", StringType()),
    StructField("total_tracks", IntegerType()),
])

TRACK = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("duration_ms", LongType()),
    StructField("popularity", IntegerType()),
    StructField("explicit", BooleanType()),
    StructField("track_number", IntegerType()),
    StructField("artists", ArrayType(ARTIST)),
    StructField("album", ALBUM),
])

ITEM = StructType([StructField("track", TRACK)])

# Only the fields the loader reads are declared; the parser skips everything else.
CHART_PAGE = StructType([
    StructField("items", ArrayType(ITEM)),
    StructField("total", IntegerType()),
    StructField("error", StructType([StructField("status", IntegerType())])),
])

CHART_PAYLOADS = StructType([
    StructField("payload_id", LongType(), False),
    StructField("chart_id", StringType(), False),
    StructField("run_date", DateType(), False),
    StructField("landed_at", TimestampNTZType(), False),
    StructField("source_file", StringType(), False),
    StructField("body", StringType(), False),
])

CHARTS = StructType([
    StructField("chart_id", StringType(), False),
    StructField("market", StringType(), False),
    StructField("chart_name", StringType(), False),
    StructField("chart_size", IntegerType(), False),
    StructField("playlist_ref", StringType(), False),
    StructField("active_since", DateType(), False),
])

PLAYS = StructType([
    StructField("play_id", LongType(), False),
    StructField("user_id", LongType()),
    StructField("song_id", StringType()),
    StructField("played_at", TimestampNTZType()),
    StructField("run_date", DateType(), False),
])

LISTENERS = StructType([
    StructField("user_id", LongType(), False),
    StructField("gender", StringType()),
    StructField("birth_year", IntegerType()),
    StructField("country", StringType()),
    StructField("created_at", TimestampNTZType(), False),
])

# The twelve snapshot fields, in staging order.
SNAPSHOT_FIELDS = [
    "song_id", "song_name", "artist_name", "artist_id", "song_duration_ms", "popularity",
    "explicit", "number_on_album", "album_id", "album_name", "album_release_date",
    "album_total_tracks",
]

# Run snapshot as staged: one row per item of the day's accepted payload.
STAGED_SNAPSHOT_COLUMNS = ["chart_id", "run_date", "position"] + SNAPSHOT_FIELDS

CHART_SONG_COLUMNS = [
    "chart_id", "song_id", "song_name", "artist_id", "album_id", "song_duration_ms", "explicit",
    "song_popularity", "entered_charts", "days_in_charts", "valid_from", "left_charts",
    "left_charts_first_absence",
]

ALBUM_COLUMNS = ["album_id", "album_name", "album_release_date", "album_total_tracks", "valid_from"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "valid_from"]
HOUR_COLUMNS = ["date_id", "year", "month", "day_numerical", "hour"]
FACT_COLUMNS = ["run_date", "play_id", "user_id", "song_id", "album_id", "artist_id", "played_at_id"]
PLAY_COLUMNS = ["play_id", "user_id", "song_id", "played_at", "run_date"]

STAGED_SNAPSHOT = StructType([
    StructField("chart_id", StringType()),
    StructField("run_date", DateType()),
    StructField("position", IntegerType()),
    StructField("song_id", StringType()),
    StructField("song_name", StringType()),
    StructField("artist_name", StringType()),
    StructField("artist_id", StringType()),
    StructField("song_duration_ms", LongType()),
    StructField("popularity", IntegerType()),
    StructField("explicit", BooleanType()),
    StructField("number_on_album", IntegerType()),
    StructField("album_id", StringType()),
    StructField("album_name", StringType()),
    StructField("album_release_date", DateType()),
    StructField("album_total_tracks", IntegerType()),
])

# Run snapshot as stored for later loads: also which payload it comes from.
RUN_SNAPSHOTS = StructType(STAGED_SNAPSHOT.fields + [StructField("payload_id", LongType())])

CHART_SONGS = StructType([
    StructField("chart_id", StringType()),
    StructField("song_id", StringType()),
    StructField("song_name", StringType()),
    StructField("artist_id", StringType()),
    StructField("album_id", StringType()),
    StructField("song_duration_ms", LongType()),
    StructField("explicit", BooleanType()),
    StructField("song_popularity", IntegerType()),
    StructField("entered_charts", DateType()),
    StructField("days_in_charts", IntegerType()),
    StructField("valid_from", DateType()),
    StructField("left_charts", DateType()),
    StructField("left_charts_first_absence", DateType()),
])

ALBUMS = StructType([
    StructField("album_id", StringType()),
    StructField("album_name", StringType()),
    StructField("album_release_date", DateType()),
    StructField("album_total_tracks", IntegerType()),
    StructField("valid_from", DateType()),
])

ARTISTS = StructType([
    StructField("artist_id", StringType()),
    StructField("artist_name", StringType()),
    StructField("valid_from", DateType()),
])

LISTENER_DIMENSION = StructType([StructField(f.name, f.dataType) for f in LISTENERS] + [StructField("valid_from", DateType())])

HOURS = StructType([
    StructField("date_id", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day_numerical", IntegerType()),
    StructField("hour", IntegerType()),
])

FACTS = StructType([
    StructField("run_date", DateType()),
    StructField("play_id", LongType()),
    StructField("user_id", LongType()),
    StructField("song_id", StringType()),
    StructField("album_id", StringType()),
    StructField("artist_id", StringType()),
    StructField("played_at_id", LongType()),
])

REJECTS = StructType([
    StructField("payload_id", LongType()),
    StructField("chart_id", StringType()),
    StructField("run_date", DateType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("reason", StringType()),
    StructField("source_file", StringType()),
    StructField("body", StringType()),
])

# What one daily load read, rejected and added.
LOAD_COUNTS = ["payloads", "rejected", "runs", "new_songs", "new_albums", "new_artists", "new_hours", "facts", "dropped"]
LOAD_LOG = StructType([StructField("run_date", DateType())] + [StructField(name, LongType()) for name in LOAD_COUNTS])
