"""Spelling variants against a brute-force version, on made-up words with odd rows."""

import re
from collections import Counter

import numpy as np

from chartmart.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall(spelling.LETTERS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def texts():
    rng = np.random.default_rng(3)
    letters = list("abcé")
    words = ["".join(rng.choice(letters, rng.integers(4, 9))) for _ in range(400)]
    chain = ["chains"] * 3 + ["chainsa"] * 6 + ["chainsab"] * 12 + ["chainsabc"] * 24 + ["chainsabcd"] * 48
    picked = rng.choice(words, 4000, p=(p := 1 / np.arange(1, 401)) / p.sum())
    rows = [" ".join(picked[i : i + 100]) + "," for i in range(0, 4000, 100)]
    return [*rows, " ".join(chain), "ÀbcdE àbcde ÀBCDE Àbcde", None, "", "1 2 3", "x" * 5000 + "-" + "x" * 4999 + " " + "x" * 5000,
            "x" * 5000 + " " + "x" * 5000 + " " + "x" * 4999 + " " + "x" * 4999, rows[0]]


def test_forms_and_roots(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(t, "own") for t in texts()], "text string, word string").repartition(4)
    want = expected(texts())
    assert any(r[2] == "chainsabcd" and r[0] == "chains" for r in want)
    assert {tuple(r) for r in spelling.spelling_variants(docs, scratch + "/whole").collect()} == want
    monkeypatch.setattr(spelling, "TILE", 7)  # nearly every piece is cut into several sets
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    monkeypatch.setattr(spelling, "COUNTED", 10)
    assert sorted(map(tuple, spelling.spelling_variants(docs, scratch + "/cut").collect()), key=str) == sorted(want, key=str)


def test_no_words(spark, scratch):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(none, scratch + "/none").count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("ab",)], "text string"), scratch + "/few").count() == 0
