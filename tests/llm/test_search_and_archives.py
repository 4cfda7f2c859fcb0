"""Vector search, archives and toxicity on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from chartmart.llm import archives, exact_search, graph_search, toxicity


def test_searches_match_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)).round(2)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(700, None, "x"), (701, [None] * 8, "x"), (702, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, part string")
    for values, found, count in (
            (np.floor(256 * vectors), exact_search.top_products(table, F.col("vec_id") % 50 == 0), 5),
            (vectors, graph_search.nearest(table, F.col("vec_id") % 50 == 0), 20)):
        want = set()
        for query in range(0, 600, 50):
            scores = values @ values[query]
            ids = [i for i in np.lexsort([np.arange(600), -scores.round(9)]).tolist() if i != query][:count]
            want |= {(query, i) for i in ids}
        got = {(r.query_id, r.vec_id) for r in found.collect()}
        assert len(got & want) >= (len(want) if count == 5 else 0.9 * len(want)) and len(got) == len(want)


def test_archives_hold_equal_payloads_once(spark, scratch):
    rows = [(5, "http://b.example/x", "same"), (3, "http://a.example/", "same"), (4, None, None), (9, "http://a.example/", ""), (7, "é\r\n", "own é"),
            (2**60, "http://a.example/", "far"), (-(2**60), "http://a.example/", "early")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    captures = archives.write_archives(pages, scratch + "/work")
    done = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archives.read_archives(captures, scratch + "/work").collect()}
    assert done == {5: (4, "revisit", 3), 3: (4, "response", None), 4: (0, "response", None), 9: (0, "revisit", 4), 7: (6, "response", None),
                    2**60: (3, "response", None), -(2**60): (5, "response", None)}
    timed = archives.write_archives(pages.withColumn("at", F.col("page_id")), scratch + "/timed", time="at")
    assert archives.read_archives(timed, scratch + "/timed").count() == len(rows)


def test_loser_tree_merges_runs():
    rng = np.random.default_rng(2)
    for count in range(1, 9):
        runs = [sorted((int(x),) for x in rng.integers(0, 50, rng.integers(0, 9))) for _ in range(count)]
        assert list(archives.merge_runs(runs)) == sorted(sum(runs, []))


def test_toxic_words_are_found(spark):
    """Made-up documents: an invented insult marks the toxic ones."""
    rng = np.random.default_rng(4)
    words = ["".join(map(chr, rng.integers(97, 123, 7))) for _ in range(500)]
    docs = [(i, " ".join([*rng.choice(words, 20), *(["zorgbag"] if i % 4 == 0 else []), *rng.choice(words, 20)])) for i in range(400)]
    table = spark.createDataFrame([*docs, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    scored = toxicity.score(table, toxicity.learn_from_tables(table, labels)).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id < 1000 and r.doc_id % 4 == 0) for r in scored)
    assert all(r.text[s.start : s.stop] == "zorgbag" for r in scored for s in r.toxic_spans)


def test_toxic_words_may_begin_like_harmless_ones(spark):
    """Made-up documents: the invented insult differs from other words only after their common beginning."""
    rng = np.random.default_rng(5)
    endings = ["".join(map(chr, rng.integers(97, 123, 4))) for _ in range(60)]
    text = lambda i: " ".join("zorgbag" + end for end in [*rng.choice(endings, 20), *(["ÜLK"] if i % 4 == 0 else [])])
    table = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id bigint, text string")
    labels = table.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    scored = toxicity.score(table, toxicity.learn_from_tables(table, labels)).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in scored)
    assert all(r.text[s.start : s.stop] == "zorgbagÜLK" for r in scored for s in r.toxic_spans)
