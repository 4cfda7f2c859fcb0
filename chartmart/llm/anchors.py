"""Cuts sequences into segments by their content, so that equal windows always get equal keys.

Each window of ``length`` symbols has as its key the least hash of the short grams in it. Windows side by side
mostly share a key; such a run and the symbols that its windows cover are a segment. Two places that hold the same
window have the same key there, so segments dealt out by key bring all equal windows together.
"""

from __future__ import annotations

import numpy as np

#: Windows handled at once, few enough for the processor's cache.
STEP = 32_000
#: Odd factors that mix hashes.
FACTORS = np.random.default_rng(20).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
#: A random number for each byte.
BYTES = np.random.default_rng(21).integers(0, 2**64, 256, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * FACTORS[0]
    return values ^ values >> np.uint64(29)


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all grams of ``size`` symbols."""
    power = size.bit_length() - 1
    for level in range(power):
        step = 1 << level
        symbols = symbols[:-step] * FACTORS[level + 1] + symbols[step:]
    if rest := size - (1 << power):  # two that overlap
        symbols = symbols[:-rest] * FACTORS[power + 1] + symbols[rest:]
    return mixed(symbols)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int, inside: bool = False) -> tuple[np.ndarray, ...]:
    """The first window, the number of windows and the key of each segment; with ``inside``, whether it may repeat itself.

    ``symbols`` holds bytes, or 64-bit hashes of other symbols, of several sequences, which end at ``ends``. No
    window crosses an end. A segment has at most as many windows as there are with one gram in common. Two of them can
    only be equal if the gram that gives the key stands in the segment more than once.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    cut = np.zeros(len(symbols) + 1, np.int32)
    np.add.at(cut, np.maximum(ends - length + 1, starts), 1)
    np.add.at(cut, ends, -1)
    whole = np.cumsum(cut[:-1]) == 0  # a window starts here
    width = length - gram + 1
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(symbols) - length + 1, STEP):
        part = symbols[at : at + STEP + length - 1]
        part = BYTES[part] if part.dtype == np.uint8 else part
        grams = gram_hashes(part, gram)
        keys = sliding_least(grams, width)
        starting = whole[at : at + len(keys)]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (starting[1:] != starting[:-1])
        runs = np.flatnonzero(first)
        counts = np.diff(np.append(runs, len(keys)))
        runs, counts = runs[starting[runs]], counts[starting[runs]]
        pieces = -(-counts // width)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        left = np.repeat(counts, pieces) - nth * width
        runs = np.repeat(runs, pieces) + nth * width
        counts = np.minimum(left, width)
        times = np.zeros(len(runs), np.int64)
        if inside:
            stands = np.append(0, np.cumsum(grams[: len(keys)] == keys))
            times += stands[runs + counts] - stands[runs]
            for behind in range(width - 1):
                times += grams[runs + counts + behind] == keys[runs]
        found.append((runs + at, counts, keys[runs], times > 1))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def word_hashes(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, as runs of bytes without ASCII white space: hash, first byte and end of each, and each text's last word.

    Returns ``hashes, starts, stops, word_ends``; ``word_ends`` counts the words up to the end of each text.
    """
    if not len(text):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(ends), np.int64)
    inside = (text != 32) & ((text < 9) | (text > 13))
    edge = np.zeros(len(text) + 1, bool)
    edge[ends] = True
    edge[0] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    stops = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) * FACTORS[40]
    long = np.arange(len(starts))
    step = 0
    while len(long):  # the nth byte of all words that have one
        hashes[long] = (hashes[long] ^ BYTES[text[starts[long] + step]]) * FACTORS[41]
        hashes[long] ^= hashes[long] >> np.uint64(31)
        step += 1
        long = long[sizes[long] > step]
        if step == 64:
            break
    for word in long.tolist():  # words beyond 64 bytes, one by one
        hashes[word] ^= np.uint64(hash_long(text[starts[word] : stops[word]].tobytes()))
    return hashes, starts, stops, np.searchsorted(starts, ends)


def hash_long(word: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(word, 7)
