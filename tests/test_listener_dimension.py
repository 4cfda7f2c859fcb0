"""The listener dimension on made-up plays at the edges of a day."""

import datetime as dt

from chartmart.plans import play_jobs
from tests.conftest import at, day, page, track, write_tables


def test_listeners_of_the_days_charts(spark, scratch):
    chart = "chart0000000000000000A"
    payloads = [(n, chart, day(n), at(n, 8), f"{n}.json", page([track(s, "al", ["p"], "2020")])) for n, s in ((1, "a"), (2, "b"))]
    tick = dt.timedelta(microseconds=1)
    plays = [(1, 1, "a", at(1, 0), day(1)), (2, 2, "a", at(2, 0), day(1)), (3, 3, "a", at(2, 0) + tick, day(1)),
             (4, 4, "a", at(1, 0) - tick, day(1)), (5, 5, "a", at(2, 5), day(2)), (6, 6, "b ", at(2, 5), day(2)),
             (7, 7, "b", at(2, 5), day(2)), (8, 1, "b", at(2, 5), day(2)), (9, None, "b", at(2, 5), day(2)), (10, 9, "b", at(2, 5), day(2)),
             (11, 8, "b", None, day(2))]
    people = [(n, " F" if n == 1 else None, 1900, None, at(1, n)) for n in range(1, 9)]
    folder = write_tables(spark, scratch + "/in", [(chart, "GLOBAL", "Top 1", 1, "playlist", day(1))], payloads, plays, [*people, people[0]])
    want = {(1, " F", 1900, None, at(1, 1), day(1)), (2, None, 1900, None, at(1, 2), day(1)), (7, None, 1900, None, at(1, 7), day(2))}
    for _ in range(2):  # loading again changes nothing
        rows = play_jobs.listener_dimension_load(spark, folder, scratch + "/target").collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == want
