"""Responses landed as files, on made-up bodies: each once, whatever it holds and however often the ingest starts."""

import os

from chartmart.session import few_listing_tasks
from chartmart.sources.files import empty_files
from chartmart.streaming.landing import ingest_responses, stored_payloads
from tests.conftest import at, day

BODIES = ['{"items": []}', "", '{"cut', "1 2\r\n3", "\n{\n  \"é\": \"é 漢\"\n}\n", '{"items": []}', "﻿{}", " "]


def land(folder, number):
    path = f"{folder}/chart_id=Ab{number % 2}/run_date=2024-01-0{1 + number % 3}/payload_id={number}"
    os.makedirs(path)
    with open(f"{path}/20240104T00000{number}.000009.json", "wb") as file:
        file.write(BODIES[number].encode())


def test_files_are_read_once(spark, scratch):
    for number in range(5):
        land(scratch + "/landing", number)
    store = ingest_responses(spark, scratch + "/landing", scratch + "/target", files_per_batch=2)
    assert stored_payloads(store).count() == 5
    assert ingest_responses(spark, scratch + "/landing", scratch + "/target").latest().version == store.latest().version
    for number in range(5, 8):
        land(scratch + "/landing", number)
    rows = {r.payload_id: r for r in stored_payloads(ingest_responses(spark, scratch + "/landing", scratch + "/target")).collect()}
    assert sorted(rows) == list(range(8))
    for number, body in enumerate(BODIES):
        r = rows[number]
        assert (r.body, r.bytes, r.chart_id, r.run_date) == (body, len(body.encode()), f"Ab{number % 2}", day(1 + number % 3))
        assert r.landed_at == at(4, 0).replace(second=number, microsecond=9)


def test_empty_files_are_listed_by_tasks(spark, scratch):
    for name in ("a/b/empty.json", "a/full.json", "c d=é/empty.txt", "empty.json"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as file:
            file.write("{}" if "full" in name else "")
    found = empty_files(spark, scratch)
    assert sorted(r.path for r in found.collect()) == [f"file:{scratch}/{name}" for name in ("a/b/empty.json", "c d=é/empty.txt", "empty.json")]
    assert empty_files(spark, scratch + "/none").count() == 0


def test_many_files_are_listed_by_few_tasks(spark, scratch):
    sc, count = spark.sparkContext, 6 * spark.sparkContext.defaultParallelism + 40
    for number in range(count):
        with open(f"{scratch}/{number}.json", "w") as file:
            file.write("{}")
    sc.setJobGroup(scratch, "listing")
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").load([f"{scratch}/{number}.json" for number in range(count)])
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(scratch) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(stage).numTasks <= 4 * sc.defaultParallelism for stage in stages)
    assert files.count() == count
