"""Removal of repeated passages and near-copy groups, against plain versions on small made-up documents."""

import re
import time

import numpy as np
import pyarrow as pa
import xxhash

from chartmart.llm import column_bwt, fm_index, repeats, simhash, substring_dedup, suffix_dedup

SCHEMA = "doc_id bigint, text string, part int, answers string"


def made_up_documents():
    """Random words with shared passages, copies, periodic text, nulls, a repeated row and a null id."""
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 110, rng.integers(1, 9)))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words, n))
    passage = text(45)
    rows = [(i, f"{text(30)} {passage if i % 3 else ''}\n{text(20)}é") for i in range(12)]
    rows += [(20, rows[1][1]), (21, rows[1][1].upper()), (22, None), (23, ""), (24, "ab " * 60), (25, "x" * 300),
             (25, "x" * 300), (None, rows[2][1]), (26, text(6000))]
    return [(*row, 1, "kept") for row in rows]


def order(doc_id):
    return 2**63 if doc_id is None else doc_id


def test_indexes_find_the_earliest_window():
    rng = np.random.default_rng(0)
    for _ in range(60):
        length, count = int(rng.integers(1, 5)), int(rng.integers(1, 12))
        sizes = rng.integers(length, length + 6, count)
        texts = rng.integers(65, 67, (count, sizes.max())).astype(np.uint8)
        texts[np.arange(sizes.max()) >= sizes[:, None]] = 0
        first, least = rng.integers(0, 9, count) * 100, {}
        windows = [(i, k, texts[i, k : k + length].tobytes()) for i in range(count) for k in range(sizes[i] - length + 1)]
        for i, k, window in windows:
            least[window] = min(least.get(window, 10**9), first[i] + k)
        for index, kind in ((column_bwt, np.uint8), (fm_index, np.uint64)):
            found = index.earliest(texts.astype(kind), sizes, first, 1, length)
            assert all(found[i, k] == least[window] for i, k, window in windows)


def test_more_shards_are_no_more_comparisons(monkeypatch):
    rng, calls, distinct = np.random.default_rng(1), [], repeats._distinct
    monkeypatch.setattr(repeats, "_distinct", lambda *given: calls.append(1) or distinct(*given))
    symbols, block = rng.integers(97, 100, 5000).astype(np.uint8), pa.RecordBatch.from_pydict({"part": [0], "block": [0]})
    starts, sizes = rng.integers(0, 4900, 3000), rng.integers(3, 9, 3000)
    texts = [symbols[a : a + n].tobytes() for a, n in zip(starts, sizes)]
    keys = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
    places = np.zeros(3000, repeats.PLACE)
    places["row"] = np.arange(3000)
    for groups in (1, 400):
        calls.clear()
        (sent,) = repeats._by_shard(block, 0, symbols, starts, sizes, keys, places, groups)
        assert len(calls) == 1
        found = {}
        for shard in sent.to_pylist():
            heads = np.frombuffer(repeats._unpacked(shard["heads"], repeats.HEAD), repeats.HEAD)
            data, ends = repeats.zstandard.decompress(shard["texts"]), np.cumsum(heads["size"])
            own = [data[end - size : end] for end, size in zip(ends, heads["size"])]
            assert len(set(own)) == len(own)
            for place in np.frombuffer(repeats._unpacked(shard["places"], repeats.PLACE), repeats.PLACE):
                assert (int(keys[place["row"]]) >> 32) % groups == shard["shard"]
                found[int(place["row"])] = own[place["text"]]
        assert [found[row] for row in range(3000)] == texts
    assert [repeats.key_buckets(blocks) for blocks in (0, 443, 5000, 50_000)] == [1, 56, 79, 782]


def test_shared_bytes(spark, scratch):
    rows, seen, want = made_up_documents(), {}, []
    texts = [(order(row[0]), (row[1] or "").encode()) for row in rows]
    for doc_id, text in texts:
        for k in range(len(text) - 49):
            seen[text[k : k + 50]] = min(seen.get(text[k : k + 50], 2**64), doc_id)
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if seen[text[k : k + 50]] < doc_id:
                gone[k : k + 50] = b"\1" * 50
        want.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(text, gone) if not g)))
    done = suffix_dedup.remove_shared_bytes(spark.createDataFrame(rows, SCHEMA), scratch + "/work").collect()
    assert sorted((order(r.doc_id), r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in done) == sorted(want)


def test_common_phrases_are_no_shared_windows(spark, scratch):
    letters = np.random.default_rng(4).integers(97, 123, (60, 200)).astype(np.uint8)
    rows = [(i, row[:100].tobytes().decode() + " in the United States" + row[100:].tobytes().decode(), 1, "") for i, row in enumerate(letters)]
    suffix_dedup.remove_shared_bytes(spark.createDataFrame(rows, SCHEMA), scratch + "/work")
    assert spark.read.parquet(scratch + "/work/repeats").count() == 0  # no segment went to an index


def test_shuffle_files_go_before_the_cut(spark, scratch):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_(\d+)_\d+_\d+\.data", files.getAllFiles().mkString(" ")))
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    before, setting = shuffles(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    suffix_dedup.remove_shared_bytes(docs, scratch + "/work")
    until = time.monotonic() + 20
    while len(shuffles() - before) > 1 and time.monotonic() < until:  # one counted the blocks
        time.sleep(0.1)
    assert len(shuffles() - before) <= 1
    assert spark.conf.get(setting) == "false"


def test_repeated_words(spark, scratch):
    rows, seen, want = made_up_documents(), {}, []
    texts = [(order(row[0]), row[1], re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    for doc_id, _, words in texts:
        for k in range(len(words) - 19):
            seen[tuple(words[k : k + 20])] = min(seen.get(tuple(words[k : k + 20]), (2**64, 0)), (doc_id, k))
    for doc_id, text, words in texts:
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if seen[tuple(words[k : k + 20])] < (doc_id, k):
                gone[k : k + 20] = [True] * 20
        want.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g) if any(gone) else text))
    done = substring_dedup.remove_repeated_words(spark.createDataFrame(rows, SCHEMA), scratch + "/work").collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, r.text or "") for r in done) == sorted((*w[:3], w[3] or "") for w in want)
    assert {(r.part, r.answers) for r in done} == {(1, "kept")}


def test_near_copy_groups(spark, scratch):
    rows = made_up_documents()
    prints = []
    for _, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = [(order(row[0]), f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, group)]
    done = simhash.near_copies(spark.createDataFrame(rows, SCHEMA), scratch + "/work").collect()
    assert sorted((order(r[0]), r[1], r[2]) for r in done) == sorted(want)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_shared_bytes(none, scratch + "/a").count() == 0
    assert substring_dedup.remove_repeated_words(none, scratch + "/b").count() == 0
    assert simhash.near_copies(none, scratch + "/c").count() == 0
