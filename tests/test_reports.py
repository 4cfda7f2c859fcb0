"""Market reach and release-age reports on small made-up rows, against brute-force counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartmart.operators.audit import mart_integrity

from chartmart.operators.reports import release_age_years, song_release_age
from chartmart.operators.songs import song_market_reach


def test_release_age_counts_whole_years_at_the_anniversary(spark):
    cases = [
        (dt.date(2024, 2, 28), dt.date(2020, 2, 29), 3),   # leap-day release, day before the anniversary
        (dt.date(2024, 2, 29), dt.date(2020, 2, 29), 4),
        (dt.date(2021, 3, 1), dt.date(2020, 2, 29), 1),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 1), 0),
        (dt.date(2023, 12, 31), dt.date(2024, 1, 1), -1),  # played before release
        (dt.date(1970, 1, 1), dt.date(2023, 6, 1), -54),   # reset device clock
        (dt.date(2024, 1, 1), None, None),
    ]
    df = spark.createDataFrame([(p, r) for p, r, _ in cases], "played date, released date")
    got = [r[0] for r in df.select(release_age_years(F.col("played"), F.col("released"))).collect()]
    assert got == [want for _, _, want in cases]


@pytest.mark.parametrize("bounded", [True, False])
def test_song_release_age_matches_brute_force(spark, bounded):
    albums = [("a1", dt.date(2020, 5, 10)), ("a2", None), ("a3", dt.date(2024, 1, 2))]
    facts = [
        # run_date, play_id, user_id, song_id, album_id, artist_id, played_at_id
        (dt.date(2024, 1, 2), 1, 10, "s1", "a1", "r1", 2024010203),
        (dt.date(2024, 1, 2), 1, 10, "s1", "a1", "r1", 2024010203),   # repeated row: two facts
        (dt.date(2024, 1, 2), 2, 11, "s1", "a1", "r1", 2024051023),   # on the anniversary
        (dt.date(2024, 1, 2), 3, None, "s2", "a2", "r2", 2024010200),  # unknown release, no listener
        (dt.date(2024, 1, 2), 4, 12, "s3", "a3", "r3", 2024010123),   # day before release
        (dt.date(2024, 1, 2), 5, 12, "s3", "a3", "r3", 2024010200),
        (dt.date(2024, 1, 2), 6, 13, "s4", "a4", "r4", 2024010200),   # album missing from dimension
    ]
    fact_df = spark.createDataFrame(facts, "run_date date, play_id bigint, user_id bigint, song_id string, "
                                           "album_id string, artist_id string, played_at_id bigint")
    album_df = spark.createDataFrame(albums, "album_id string, album_release_date date")
    bound = len(albums) if bounded else None
    got = {r["age_years"]: (r["plays"], r["listeners"], r["albums"])
           for r in song_release_age(fact_df, album_df, album_bound=bound).collect()}

    released = dict(albums)
    groups = defaultdict(list)
    for _, _, user, _, album, _, hour in facts:
        played = dt.date(hour // 1000000, hour // 10000 % 100, hour // 100 % 100)
        rel = released.get(album)
        age = None if rel is None else played.year - rel.year - ((played.month, played.day) < (rel.month, rel.day))
        groups[age].append((user, album))
    want = {age: (len(rows), len({u for u, _ in rows if u is not None}), len({a for _, a in rows}))
            for age, rows in groups.items()}
    assert got == want
    assert got[3] == (2, 1, 1) and got[4] == (1, 1, 1) and got[-1] == (1, 1, 1)


def test_song_market_reach_matches_brute_force(spark):
    charts = [("g", "GLOBAL"), ("de", "DE"), ("de2", "DE"), ("fr", "FR")]
    snaps = [
        # chart_id, run_date, position, song_id
        ("g", dt.date(2024, 1, 1), 1, "hit"), ("de", dt.date(2024, 1, 1), 1, "hit"),
        ("de2", dt.date(2024, 1, 1), 3, "hit"), ("fr", dt.date(2024, 1, 1), 2, "hit"),
        ("de", dt.date(2024, 1, 1), 2, "local"), ("de2", dt.date(2024, 1, 1), 1, "local"),
        ("g", dt.date(2024, 1, 2), 5, "hit"), ("fr", dt.date(2024, 1, 2), 4, "only_fr"),
    ]
    snap_df = spark.createDataFrame(snaps, "chart_id string, run_date date, position int, song_id string")
    chart_df = spark.createDataFrame(charts, "chart_id string, market string")
    got = {(r["run_date"], r["song_id"]): (r["charts"], r["markets"], r["best_position"])
           for r in song_market_reach(snap_df, chart_df).collect()}
    market = dict(charts)
    groups = defaultdict(list)
    for chart, day, pos, song in snaps:
        groups[(day, song)].append((chart, pos))
    want = {k: (len(v), len({market[c] for c, _ in v}), min(p for _, p in v)) for k, v in groups.items()}
    assert got == want
    assert got[(dt.date(2024, 1, 1), "local")] == (2, 1, 1)


def test_audit_counts_facts_with_unknown_or_null_keys(spark):
    # Made-up mart rows: one fact names an album the dimension lacks, one has no artist.
    facts = spark.createDataFrame(
        [(1, "s1", "a1", "r1", 2024010100), (2, "s1", "a1", "r1", 2024010100),
         (3, "s1", "zz", "r1", 2024010100), (4, "s1", "a1", None, 2024010100)],
        "play_id long, song_id string, album_id string, artist_id string, played_at_id long")
    chart_songs = spark.createDataFrame([("c", "s1")], "chart_id string, song_id string")
    albums = spark.createDataFrame([("a1",)], "album_id string")
    artists = spark.createDataFrame([("r1",)], "artist_id string")
    dates = spark.createDataFrame([(2024010100,)], "date_id long")
    plays = spark.createDataFrame([(i,) for i in range(1, 6)], "play_id long")
    drops = spark.createDataFrame([(5,)], "play_id long")
    rows = {r["check_name"]: r["violations"]
            for r in mart_integrity(spark, chart_songs, albums, artists, dates, facts, plays, drops).collect()}
    assert rows["facts_unknown_album"] == 1 and rows["facts_unknown_artist"] == 1
    assert rows["facts_unknown_song"] == 0 and rows["facts_unknown_hour"] == 0
    assert rows["plays_unaccounted"] == 0 and rows["albums_key_unique"] == 0
