"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

The SQL runs over the raw tables registered as views under their own names. A shared block of
common table expressions (``sql/run_snapshots.sql``) parses, gates and chooses payloads; each
query file adds its own expressions and final SELECT.
"""

from __future__ import annotations

from importlib import resources

COMMON = "run_snapshots"


def _text(name: str) -> str:
    raw = resources.files("chartmart.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str) -> str:
    body = _text(name)
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {_text(COMMON)}{joiner}{body}"


def plain(name: str) -> str:
    return _text(name)


def wrap(inner: str, select: str) -> str:
    return f"SELECT {select} FROM ({inner}) AS t"


def reference_queries() -> dict[str, str]:
    chart_songs = compose("chart_songs")
    facts = compose("play_facts")
    return {
        "chart_payload_ingest": compose("run_snapshot_rows"),
        "payload_rejects": compose("payload_rejects"),
        "run_snapshot_select": compose("run_snapshot_select"),
        "history_replay": chart_songs,
        "daily_chart_load": chart_songs,
        "daily_load_backfill": chart_songs,
        "incremental_chart_load": chart_songs,
        "incremental_play_facts": facts,
        "streaming_payload_quarantine": compose("payload_rejects"),
        "play_dedup": plain("distinct_plays"),
        "streaming_play_dedup": plain("distinct_plays"),
        "streaming_hourly_play_counts": plain("hourly_counts"),
        "late_play_report": plain("late_plays"),
        "listener_activity_summary": plain("listener_activity"),
        "hour_dimension_load": plain("hour_dimension"),
        "chart_exit_restamp": wrap(chart_songs, "chart_id, song_id, left_charts"),
        "chart_exit_first_absence": wrap(chart_songs, "chart_id, song_id, left_charts_first_absence AS left_charts"),
        "song_counting_upsert": wrap(chart_songs, "chart_id, song_id, song_name, artist_id, album_id, "
                                     "song_duration_ms, explicit, song_popularity, entered_charts, "
                                     "days_in_charts, valid_from"),
        "play_fact_load": facts,
        "dropped_play_report": compose("dropped_plays"),
        "album_dimension_load": compose("album_dimension"),
        "chart_movement_summary": compose("chart_movement"),
        "song_daily_plays": wrap(facts, "run_date, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners")
        + " GROUP BY run_date, song_id",
        "song_market_reach": compose("song_market_reach"),
        "song_release_age": compose("song_release_age"),
        "country_play_share": compose("country_play_share"),
        "distinct_listeners_per_song": wrap(facts, "song_id, count(DISTINCT user_id) AS listeners, count(*) AS plays")
        + " GROUP BY song_id",
    }
