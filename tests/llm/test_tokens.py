"""Encoding, record files and packing against the tokenizers library, on made-up texts with odd rows."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartmart.llm import packing, records, tokens
from chartmart.llm.segment_tree import Merges, merge_words
from chartmart.llm.vocabulary import load_vocabulary, ranked_encoder


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    letters = list("aAbeinorst  .,'sé Σς漢字\n\t\x1c̀İ9")
    texts = ["".join(rng.choice(letters, rng.integers(1, 400))) for _ in range(60)]
    texts += [None, "", " ", "x" * 3000, "I'll <|endoftext|> stay", "the cat sat on the mat " * 900]
    return [(i, text, "own") for i, text in enumerate(texts)] + [(3, texts[3], "own")]  # a repeated row


def encoded(name, text):
    return Tokenizer.from_str(load_vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    tokenizer = Tokenizer.from_str(load_vocabulary("word_bpe_49k.json"))
    want = [(i, encoded("word_bpe_49k.json", text)) for i, text, _ in rows]
    done = tokens.encode_and_decode(docs, load_vocabulary("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id, r.ids, r.decoded) for r in done) == sorted(
        (i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want)


def test_long_words_merge_as_one_pair_at_a_time():
    rng = np.random.default_rng(2)
    for turn in range(12):
        pairs = {(int(a), int(b)): 0 for a, b in rng.integers(0, 3 + turn, (12, 2))}
        ranked = [(a, b, 3 + i) for i, (a, b) in enumerate(pairs)]
        rng.shuffle(ranked)  # so that a merge may make a pair of lower rank
        ranks = {(a, b): (rank, made) for rank, (a, b, made) in enumerate(ranked)}
        words = rng.integers(0, 3, (5, 90))
        merged = merge_words(words, Merges([tuple(map(int, row)) for row in ranked]))
        for word, found in zip(words.tolist(), merged, strict=True):
            while True:
                options = [(ranks[pair][0], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks]
                if not options:
                    break
                i = min(options)[1]
                word[i : i + 2] = [ranks[word[i], word[i + 1]][1]]
            assert found[found >= 0].tolist() == word


def test_very_long_word():
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 200_000)
    text = "".join(letters)
    assert np.frombuffer(tokens.encoder(load_vocabulary("word_bpe_49k.json"))([text])[0], "<u4").tolist() == encoded(
        "word_bpe_49k.json", text)


def test_texts_of_common_characters_are_encoded_whole():
    rng = np.random.default_rng(3)
    common = [chr(c) for c in [*range(1, 0x1C), *range(0x20, 0x180), *range(0x2010, 0x2028), 0x20AC]]
    texts = ["".join(rng.permutation(common)) for _ in range(40)]  # made up, as are the others
    texts += ["It's WE'LL 'sé I’ll 12³ x2—y\x85\xa0…", "".join(rng.choice(list("abcdefgé"), 200_000)), "", " \n"]
    encode = ranked_encoder(load_vocabulary("word_bpe_49k.json"))
    encode.known.clear()
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoded("word_bpe_49k.json", text)
    assert not encode.known  # no chunk of them had to be kept


def test_records_read_back_in_order(spark, rows, scratch):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, file string")
    index = records.write_records(docs, load_vocabulary("word_bpe_49k.json"), 2, scratch + "/work")
    done = sorted((r.start, r.doc_id, bytes(r.ids)) for r in records.read_records(index, scratch + "/work").collect())
    start = 0
    for (at, doc_id, ids), (want_id, text, _) in zip(done, sorted(rows, key=lambda row: row[0]), strict=True):
        want = np.array([*encoded("word_bpe_49k.json", text), 2], "<u4").tobytes()
        assert (at, doc_id, ids) == (start, want_id, want)
        start += len(want) // 4
    files = sorted({(r.part, r.file) for r in index.collect()})
    plain = [ids.astype("<u4").tobytes() for _, file in files for ids in records.read_file(f"{scratch}/work/{file}")]
    assert plain == [ids for _, _, ids in done]


def test_packed_sequences_have_no_gap(spark, rows, scratch):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string").repartition(5)
    done = packing.pack(docs, load_vocabulary("byte_bpe_50k.json"), scratch + "/work", capacity=256).collect()
    ids = {i: np.array([*encoded("byte_bpe_50k.json", text), 0], "<u4") for i, text, _ in rows}
    assert sum(r.length for r in done) == sum(len(ids[i]) for i, *_ in rows)
    ends = {}
    for r in sorted(done, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 256
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(end <= 128 for end in ends.values()) <= 1


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert tokens.encode_and_decode(none, load_vocabulary("word_bpe_49k.json")).count() == 0
    index = records.write_records(none, load_vocabulary("word_bpe_49k.json"), 2, scratch + "/a")
    assert records.read_records(index, scratch + "/a").count() == 0
    assert packing.pack(none, load_vocabulary("byte_bpe_50k.json"), scratch + "/b").count() == 0
