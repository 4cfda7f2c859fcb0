"""Reordered texts against a plain version, and an exact round trip, on made-up texts with odd rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmart.llm.fill_middle import fill_in_middle, restored

SCHEMA = "doc_id bigint, text string, form string"


def rows():
    rng = np.random.default_rng(11)
    letters = list("ab \n\né漢🎵\r ")
    texts = ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "a", "é", "has <S> in it\nb\n", "<\nS>\n<P\n", "long é\n" * 50_000, "🎵" * 70_000]
    out = [(i, text, "own") for i, text in enumerate(texts)]
    return [*out, out[0], (-5, "x\ny\nz", "own"), (2**62, "x\ny\nz", "own"), (None, "x\ny\nz", "own")]


def expected(doc_id, text, unit, percent, spm):
    text = text or ""
    hexes = hashlib.sha256(f"7:{doc_id}".encode() if doc_id is not None else b"7").hexdigest()
    h = [int(hexes[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "percent", "spm"), [("line", 100, 50), ("character", 60, 20)])
def test_cut_and_restored(spark, unit, percent, spm):
    docs = spark.createDataFrame(rows(), SCHEMA)
    done = fill_in_middle(docs, 7, unit, percent, spm).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(done) == len(rows()) and {r.form for r in done} == {"plain", "psm", "spm"}
    for (doc_id, text, _), r in zip(rows(), done, strict=True):
        assert tuple(r)[1:6] == expected(doc_id, text, unit, percent, spm)
        assert r.doc_id == doc_id and r.restored == (text or "")


def test_empty_table_and_bad_marks(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(none, 7).count() == 0
    with pytest.raises(ValueError, match="marks"):
        fill_in_middle(none, 7, marks=("<P>", "<S>", "x<"))
