"""The digest index against a dictionary, and groups of equal texts against a plain version."""

import hashlib
from collections import defaultdict

import numpy as np

from chartmart.llm import exact_dedup
from chartmart.llm.cuckoo import DigestIndex


def digests(numbers):
    return np.frombuffer(b"".join(hashlib.sha256(str(n).encode()).digest() for n in numbers), np.uint64).reshape(-1, 4)


def test_index_keeps_live_digests():
    rng, index, live = np.random.default_rng(1), DigestIndex(4), {}
    for turn in range(30):
        new = np.arange(turn * 700, turn * 700 + rng.integers(1, 700))
        live.update(zip(new.tolist(), index.add(digests(new)).tolist(), strict=True))
        gone = rng.choice(list(live), len(live) // 3, replace=False).tolist()
        index.remove(np.array([live.pop(n) for n in gone], np.int64))
        everything = np.arange(turn * 700 + 800)
        assert index.find(digests(everything)).tolist() == [live.get(n, -1) for n in everything.tolist()]
    small, numbers = index.compacted(np.array([*live.values()][:50] * 2))
    assert small.find(digests([*live][:50])).tolist() == numbers.tolist()[:50] == numbers.tolist()[50:] and small.used == 50
    assert len(index.marks) > 4 and index.find(digests([])).tolist() == []


def rows():
    rng = np.random.default_rng(2)
    texts = ["the Hot one", *(f"Text {n}" for n in range(60)), "É", "é", "", None, " ", "x" * 300_000, "X" * 300_000]
    ids = rng.permutation(900).tolist()
    out = [(i, texts[0] if i % 3 == 0 else texts[rng.integers(0, len(texts))], "own") for i in ids]
    out += [(i, text.upper() if text and i % 2 else text, "own") for i, text, _ in out[:50]]  # repeated ids
    return [*out, (None, "text 7", "own"), (None, "only null", "own"), (None, "only null", "own"), (2**63 - 1, "text 7", "own")]


def lower(text):
    return (text or "").encode().lower()


def check(done):
    groups = defaultdict(list)
    for doc_id, text, _ in rows():
        groups[hashlib.sha256(lower(text)).digest()].append(doc_id)
    low = -(2**70)
    largest = {d: max(ids, key=lambda i: low if i is None else i) for d, ids in groups.items()}
    assert sorted(str(tuple(r)[:3]) + r.digest.hex() for r in done) == sorted(
        str((i, largest[d], len(ids))) + d.hex() for d, ids in groups.items() for i in ids)
    kept = [(bytes(r.digest), r.doc_id) for r in done if r.kept]
    assert len(kept) == len(groups) and dict(kept) == largest


def test_groups(spark, scratch):
    docs = spark.createDataFrame(rows(), "doc_id bigint, text string, digest string").repartition(6)
    check(exact_dedup.equal_texts(docs, scratch + "/whole").collect())


def test_tasks_that_hand_groups_on_early(monkeypatch):
    """Many small batches through a task that holds few documents."""
    import pyarrow as pa
    from pyspark import TaskContext

    monkeypatch.setattr(exact_dedup, "HELD", 40)
    monkeypatch.setattr(TaskContext, "get", staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 3})()))
    ids = [exact_dedup.NO_ID if i is None else i for i, *_ in rows()]
    own = [hashlib.sha256(lower(text)).digest() for _, text, _ in rows()]
    batches = [pa.RecordBatch.from_arrays([pa.array(ids[i : i + 9]), pa.array(own[i : i + 9], pa.binary())], names=["id", "digest"])
               for i in range(0, len(ids), 9)]
    groups = list(exact_dedup._gather(iter(batches)))
    numbers = [n for g in groups for n in g.column("number").to_pylist()]
    assert len(groups) > 3 and len(set(numbers)) == len(numbers)
    answers = {n: (s, k, h) for b in exact_dedup._merge(iter(groups)) for n, s, k, h in
               zip(*(b.column(c).to_pylist() for c in ("number", "size", "keep", "holds")), strict=True)}
    row = type("Row", (tuple,), {"doc_id": property(lambda r: r[0]), "kept": property(lambda r: r[3]), "digest": property(lambda r: r[4])})
    named = {exact_dedup.NO_ID: None}
    check([row((named.get(i, i), named.get(keep, keep), size, holds and place == 0, digest))
           for g in groups for n, digest, members in zip(*(g.column(c).to_pylist() for c in ("number", "digest", "ids")), strict=True)
           for size, keep, holds in [answers[n]] for place, i in enumerate(members)])


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert exact_dedup.equal_texts(none, scratch + "/none").count() == 0
