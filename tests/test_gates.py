"""Gate and flattening edge cases on made-up payloads."""

import json

import pytest
from chartmart.plans import chart_jobs
from tests.conftest import at, day, page, track, write_tables

CHART = "chart0000000000000000A"


def good(prefix="s"):
    return [track(f"{prefix}{i}", "alb", ["art"], "2020-01-01", 50 - i) for i in range(3)]


def bodies():
    dup = good()
    dup[2] = track("s0", "alb", ["art"], "2020-01-01")
    no_artist = good()
    no_artist[1]["track"]["artists"] = []
    two_artists = good()
    two_artists[0]["track"]["artists"].append({"id": "feat", "name": "Featured"})
    return {
        1: page(good()),                                  # accepted
        2: '{"error": {"status": 401, "message": "expired"}}',
        3: page(good())[:40],                              # cut off mid-text
        4: page(good()[:2]),                               # one short
        5: page(good() + [track("s9", "alb", ["art"], "2020")]),  # one over: cut to 3, accepted
        6: page(dup),
        7: page(no_artist),
        8: page([None] + good()[:2]),
        9: page([]),
        10: page(two_artists),
        11: json.dumps([1, 2, 3]),
        12: page(good()) + " trailing",
        13: page(good()) + page(good()),                   # two answers in one file
        14: '{"items": [1, 2, 3], "total": 3}',
        15: "\n" + json.dumps(json.loads(page(good())), indent=2) + "\n",  # accepted
        16: "",
        17: str(json.loads(page(good()))).replace("None", "null").replace("False", "false"),  # quoted by apostrophes
        18: page([7] + good()),
    }


@pytest.fixture()
def folder(spark, scratch):
    rows = [(n, CHART, day(n), at(n, 8), f"landing/{n}.json", b) for n, b in bodies().items()]
    charts = [(CHART, "GLOBAL", "Top 3", 3, "playlist0000000000000A", day(1))]
    return write_tables(spark, scratch + "/in", charts, rows, [])


def test_reject_reasons(spark, folder):
    reasons = {r["payload_id"]: r["reason"] for r in chart_jobs.payload_rejects(spark, folder).collect()}
    assert reasons == {2: "malformed", 3: "malformed", 4: "wrong_size", 6: "duplicate_id", 7: "null_key",
                       8: "null_key", 9: "wrong_size", 11: "malformed", 12: "malformed", 13: "malformed",
                       14: "null_key", 16: "malformed", 17: "malformed", 18: "null_key"}


def test_kinds_and_counts(spark, folder):
    kinds = {r["payload_id"]: (r["kind"], r["error_status"]) for r in chart_jobs.payload_json_parse(spark, folder).collect()}
    assert kinds[1] == ("page", None) and kinds[2] == ("error", 401) and kinds[3] == ("unreadable", None)
    assert kinds[11] == ("other", None) and kinds[14] == kinds[15] == kinds[18] == ("page", None)
    assert {kinds[n] for n in (12, 13, 16, 17)} == {("unreadable", None)}
    scan = {r["payload_id"]: (r["parsed"], r["item_count"]) for r in chart_jobs.payload_scan(spark, folder).collect()}
    assert scan[5] == (True, 4) and scan[9] == (True, 0) and scan[3] == (False, None) and scan[2] == (True, None)
    assert scan[11] == scan[12] == scan[13] == scan[16] == (False, None)
    assert scan[14] == scan[15] == (True, 3) and scan[18] == (True, 4)


def test_first_n_and_lead_artist(spark, folder):
    kept = chart_jobs.chart_first_n(spark, folder).where("payload_id = 5").collect()
    assert [r["position"] for r in kept] == [1, 2, 3]
    lead = {r["position"]: (r["artist_count"], r["artist_id"])
            for r in chart_jobs.lead_artist_pick(spark, folder).where("payload_id = 10").collect()}
    assert lead[1] == (2, "art")
    empty = chart_jobs.lead_artist_pick(spark, folder).where("payload_id = 7 AND position = 2").first()
    assert (empty["artist_count"], empty["artist_id"]) == (0, None)


def test_snapshot_takes_accepted_payloads_only(spark, folder):
    runs = {r["run_date"].day for r in chart_jobs.chart_payload_ingest(spark, folder).select("run_date").distinct().collect()}
    assert runs == {1, 5, 10, 15}


def test_release_dates(spark, scratch):
    raw = ["2022-05-20", "1985", "1985-09", "", None, "abcd", "2023-02-29", "23-05-2019", " 1985", "0000"]
    items = [track(f"s{i}", f"al{i}", ["art"], r) for i, r in enumerate(raw)]
    rows = [(1, CHART, day(1), at(1, 8), "landing/1.json", page(items))]
    charts = [(CHART, "GLOBAL", "Top", len(items), "playlist0000000000000A", day(1))]
    folder = write_tables(spark, scratch + "/rd", charts, rows, [])
    got = {r["raw_release_date"]: r["d"] for r in chart_jobs.release_date_normalize(spark, folder)
           .selectExpr("raw_release_date", "CAST(release_date AS STRING) AS d").collect()}
    assert got == {"2022-05-20": "2022-05-20", "1985": "1985-01-01", "1985-09": None, "": None, None: None,
                   "abcd": None, "2023-02-29": None, "23-05-2019": None, " 1985": None, "0000": "0000-01-01"}
