"""Byte-pair vocabularies: cutting texts into chunks that no token spans, and encoding each chunk once.

A vocabulary is the text of a ``tokenizers`` JSON file, so that it can travel with the task.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from chartmart.llm.segment_tree import Merges, merge_words

#: Unicode's white space. Python's own ``\s`` also takes the separators 1C to 1F, which vocabularies see as symbols.
SPACE = "\t-\r \x85\xa0  -     　"
SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = re.compile(f"[^{SPACE}]+")
SPACED = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Anything but Latin letters, usual punctuation and white space. The rest has no other normal form, and Python sees it as
#: vocabularies do.
UNCOMMON = re.compile("[^\x01-\x1b -\u017f\u2010-\u2027\u20ac]")
#: Chunks that one Python worker remembers before it starts anew, with those at hand that it had before.
REMEMBERED = 200_000
#: What byte-level vocabularies merge on its own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_vocabulary(name: str, folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes whole texts by merging byte pairs; remembers the ids of each chunk of text that it has seen."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        self.special = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in spec["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.drops_space = self.normalizer is not None
        self.words = regex.compile(_split_pattern(spec))
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.merged: dict[str, bytes] = {}
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in map(_pair, model["merges"])])
        self.inner, self.final = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.inner[byte], self.final[byte] = ids[character], ids[character + suffix]

    def chunks(self, text: str) -> list[str]:
        """Cut a text where no token reaches across."""
        if not self.drops_space:
            return SPACED.findall(text)
        return WORDS.findall(text) if SEPARATORS.search(text) else text.split()

    def learn(self, chunks: set[str]) -> None:
        """Find the ids of chunks, all at once; words that several chunks share are merged once."""
        plain = list(chunks)
        if self.drops_space:
            others = [chunk for chunk in plain if not chunk.isascii()]
            plain = [chunk for chunk in plain if chunk.isascii()] + others
            chunks, plain = plain, [chunk.lower() for chunk in plain[: len(plain) - len(others)]]
            for start in range(0, len(others), 1000):  # normal forms and lower case don't reach across a space
                plain += self.normalizer.normalize_str(" ".join(others[start : start + 1000])).split(" ")
        single, several = {}, {}
        for chunk, text in zip(chunks, plain, strict=True):
            if text.isalpha():
                single[chunk] = text
            elif self.drops_space and text[-1] in ".,;:!?" and text[:-1].isalpha():
                several[chunk] = (text[:-1], text[-1])
            else:
                several[chunk] = self.words.findall(text)
        ids = self.merged
        new = list(set(single.values()).union(*several.values()) - ids.keys())
        ids.update(zip(new, self.encode_words([word.encode() for word in new]), strict=True))
        self.known.update(zip(single, map(ids.__getitem__, single.values()), strict=True))
        for chunk, words in several.items():
            self.known[chunk] = b"".join([ids[word] for word in words])
        for word in [word for word in new if len(word) > 100]:
            del ids[word]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, by segment trees over words of like size."""
        encoded: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        classes = np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64)
        for size in np.unique(classes).tolist():
            chosen, step = np.flatnonzero(classes == size), max(1, 400_000 >> size)
            for start in range(0, len(chosen), step):
                self._merge(words, chosen[start : start + step], sizes, encoded)
        return encoded

    def _merge(self, words: list[bytes], chosen: np.ndarray, sizes: np.ndarray, encoded: list[bytes]) -> None:
        own = sizes[chosen]
        data = np.frombuffer(b"".join([words[i] for i in chosen.tolist()]), np.uint8)
        inside = np.arange(own.max()) < own[:, None]
        symbols = np.full(inside.shape, -1)
        symbols[inside] = self.inner[data]
        symbols[np.arange(len(own)), own - 1] = self.final[data[np.cumsum(own) - 1]]
        merged = merge_words(symbols, self.merges)
        kept = merged >= 0
        flat = merged[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        start = 0
        for i, end in zip(chosen.tolist(), ends, strict=True):
            encoded[i] = flat[start:end]
            start = end

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        parts = []
        for text in texts:
            cut = self.special_cut.split(text) if text and self.special_cut and "<|" in text else [text or ""]
            parts.append([[part] if part in self.special else self.chunks(part) for part in cut])
        new = set().union(*(chunks for cut in parts for chunks in cut)) - self.known.keys() - self.special.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.before, self.known = self.known, {}
            new = set().union(*(chunks for cut in parts for chunks in cut)) - self.special.keys()
        if len(self.merged) > REMEMBERED:
            self.merged = {}
        again = new & self.before.keys()
        self.known.update(zip(again, map(self.before.__getitem__, again), strict=True))
        self.learn(new - again)
        self.known |= self.special
        get = self.known.__getitem__
        out = [b"".join([b"".join(map(get, chunks)) for chunks in cut]) for cut in parts]
        for chunk in [c for c in new if len(c) > 100]:
            del self.known[chunk]
        return out


class RankedEncoder(Encoder):
    """Encodes as :class:`Encoder` does, but merges words by ``tiktoken``, which is faster.

    For vocabularies with an end-of-word suffix whose ids follow the ranks of their merges. A byte that the words don't
    have stands for the suffix; it joins the last byte first, as those pairs have the lowest ranks. Texts of common
    characters, which have no zero byte, are encoded whole and remembered nowhere; others go chunk by chunk.
    """

    END, NO_BYTE = "\0", b"\xff"

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        spec = json.loads(vocabulary)
        back, suffix = byte_characters(), spec["model"]["end_of_word_suffix"]
        tokens = [(bytes(back[c] for c in token.removesuffix(suffix)), token.endswith(suffix), i)
                  for token, i in spec["model"]["vocab"].items() if token not in self.special]

        def merging(pattern: str, end: bytes) -> tiktoken.Encoding:
            ranks = {token + (end if last else b""): i for token, last, i in tokens if end not in token}
            return tiktoken.Encoding("words", pat_str=pattern, special_tokens={}, mergeable_ranks=ranks)

        self.ranked = merging(BYTE_LEVEL, self.NO_BYTE)
        self.whole = merging(f"[^{self.END}]+{self.END}", self.END.encode())
        self.common_words = re.compile(_common_pattern(_split_pattern(spec)))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        merge, end = self.ranked._encode_single_piece, self.NO_BYTE
        return [array("I", merge(word + end)).tobytes() for word in words]

    def encode_whole(self, text: str) -> bytes:
        """The ids of a text of common characters."""
        words = self.common_words.findall(text.lower())
        words.append("")
        return array("I", self.whole.encode_ordinary(self.END.join(words))).tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        odd = [i for i, text in enumerate(texts) if text and (UNCOMMON.search(text) or "<|" in text)]
        others = dict(zip(odd, super().__call__([texts[i] for i in odd]), strict=True)) if odd else {}
        return [others[i] if i in others else self.encode_whole(text or "") for i, text in enumerate(texts)]


def _pair(merge: str | list[str]) -> list[str]:
    return merge if isinstance(merge, list) else merge.split(" ")


def _common_pattern(pattern: str) -> str:
    """A split pattern for common characters only, with its letters and numbers spelt out, as ``re`` has no such classes."""
    common = [chr(c) for c in range(0x2028) if not UNCOMMON.match(chr(c))]
    for kind in "LN":
        pattern = pattern.replace(f"\\p{{{kind}}}", "".join(c for c in common if unicodedata.category(c)[0] == kind))
    return pattern


def _split_pattern(spec: dict) -> str:
    """The pattern of what is merged on its own: the file's, or that which byte-level vocabularies imply."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    given = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
    return given[0] if given else BYTE_LEVEL


class ByteLevelEncoder:
    """Encodes by ``tiktoken``, which is faster for vocabularies of plain bytes whose ids follow their ranks."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        back = byte_characters()
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL, special_tokens=special,
                                          mergeable_ranks={k: i for k, i in ranks.items() if i not in special.values()})

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode(text or "", allowed_special="all"), np.uint32) for text in texts]


class Decoder:
    """Turns ids into text as the vocabulary's own decoder does; ids that it lacks are left out."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.joined = spec["decoder"] is None
        tokens = {i: token for token, i in spec["model"]["vocab"].items()}
        special = {token["id"]: token["content"] for token in spec["added_tokens"]}
        if self.joined:
            self.tokens = tokens | special
        else:
            back = byte_characters()
            self.tokens = {i: bytes(back[c] for c in token) for i, token in tokens.items()}
            self.tokens |= {i: token.encode() for i, token in special.items()}

    def __call__(self, ids: list[int]) -> str:
        try:
            parts = list(map(self.tokens.__getitem__, ids))
        except KeyError:
            parts = [self.tokens[i] for i in ids if i in self.tokens]
        return " ".join(parts) if self.joined else b"".join(parts).decode("utf-8", "replace")


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, back to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(vocabulary)


@functools.lru_cache(maxsize=4)
def ranked_encoder(vocabulary: str) -> RankedEncoder:
    return RankedEncoder(vocabulary)


@functools.lru_cache(maxsize=4)
def byte_level_encoder(vocabulary: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(vocabulary)


@functools.lru_cache(maxsize=4)
def decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)
