"""A compressed FM-index over many sequences of words, searched backwards for the windows of streamed sequences."""

from __future__ import annotations

import numpy as np

LAST = np.iinfo(np.int64).max


class WaveletTree:
    """Counts symbols before any place of a sequence, from one bit for each level and place with running counts."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.depth = max(1, int(alphabet - 1).bit_length())
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(self.depth)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
            words = packed.view("<u8")
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((words, np.append(0, counts[:-1]), len(bits) - int(counts[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where places end up below the last level, by symbol; the difference of two walks counts the symbol."""
        for level, (words, counts, zeros) in enumerate(self.levels):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(words[word] & below)
            places = np.where(symbols >> (self.depth - 1 - level) & 1, zeros + ones, places - ones)
        return places


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Sort all suffixes by doubling the length that they are sorted by, until all differ."""
    rank, step = text, 1
    while True:
        keys = rank * (int(rank.max()) + 2)
        keys[:-step] += rank[step:] + 1
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        step *= 2
        if step >= len(text) or rank[order[-1]] == len(text) - 1:
            return order


class FmIndex:
    """Finds which rows of the sorted suffixes start with a window of ``length`` words.

    Each indexed sequence is followed by an end symbol of its own; these sort before all words.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, length: int):
        """``words`` has all sequences in turn, as numbers from 0."""
        strings, alphabet = len(sizes), int(words.max()) + 1
        ends = np.cumsum(sizes + 1) - 1
        inside = np.ones(len(words) + strings, bool)
        inside[ends] = False
        text = np.empty(len(inside), np.int64)
        text[inside], text[ends] = words + strings, np.arange(strings)
        self.order = suffix_order(text)
        self.tree = WaveletTree(np.maximum(text[self.order - 1] - strings + 1, 0), alphabet + 1)  # 0: an end
        counts = np.bincount(words, minlength=alphabet)
        self.start = strings + np.cumsum(counts) - counts - self.tree.walk(np.arange(1, alphabet + 1), np.zeros(alphabet, np.int64))
        padded = np.append(text, np.full(length, -1))
        here, before = self.order[1:], self.order[:-1]
        same = np.ones(len(here), bool)
        for k in range(length - 1):
            same[same] = padded[here[same] + k] == padded[before[same] + k]
        edge = np.append(True, ~same)
        self.edges = np.append(np.flatnonzero(edge), len(text))
        self.group = np.cumsum(edge) - 1
        self.length = length

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that start with a word and then with what the rows from ``low`` up to ``high`` start with."""
        both = self.tree.walk(np.tile(words + 1, 2), np.concatenate([low, high])) + np.tile(self.start[words], 2)
        return both[: len(low)], both[len(low) :]

    def search(self, texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Matching statistics of sequences, from their ends on: sequence, first word, and rows of each whole window.

        A match that has reached ``length`` words loses its last word before it takes one more in front. A match
        without rows starts anew with the next word.
        """
        active = np.flatnonzero(sizes > 0)
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.order))
        matched = np.zeros(len(sizes), np.int64)
        found, taken = [], 0
        while len(active):
            full = active[matched[active] == self.length]
            group = self.group[low[full]]
            low[full], high[full] = self.edges[group], self.edges[group + 1]
            starts = sizes[active] - taken - 1
            low[active], high[active] = self.extend(texts[active, starts], low[active], high[active])
            matched[active] = np.minimum(matched[active] + 1, self.length)
            none = active[low[active] >= high[active]]
            low[none], high[none], matched[none] = 0, len(self.order), 0
            hit = matched[active] == self.length
            found.append((active[hit], starts[hit], low[active[hit]], high[active[hit]]))
            taken += 1
            active = active[sizes[active] > taken]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def earliest(texts: np.ndarray, sizes: np.ndarray, first: np.ndarray, step: int, length: int) -> np.ndarray:
    """For each window of ``length`` words, the least place of an equal one in the same sequences.

    A window that starts at word ``k`` of sequence ``i`` has the place ``first[i] + k * step``. Returns an array with
    a row for each sequence and a column for each ``k``; every sequence has a window at least.
    """
    inside = np.arange(texts.shape[1]) < sizes[:, None]
    words = np.unique(texts[inside], return_inverse=True)[1]
    numbers = np.zeros(texts.shape, np.int64)
    numbers[inside] = words
    index = FmIndex(words, sizes, length)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    places = np.where(start + length <= sizes[owner], first[owner] + start * step, LAST)[index.order]
    strings, starts, low, high = index.search(numbers, sizes)
    rows, which = np.unique(low, return_index=True)
    bounds = np.stack([rows, high[which]], axis=1).ravel()
    least = np.minimum.reduceat(np.append(places, LAST), bounds)[::2]
    out = np.zeros((len(sizes), int(sizes.max()) - length + 1), np.int64)
    out[strings, starts] = least[np.searchsorted(rows, low)]
    return out
