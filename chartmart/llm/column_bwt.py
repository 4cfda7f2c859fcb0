"""The Burrows-Wheeler transform and common prefixes of many strings, built column by column.

Every round puts one more symbol of each string, from its end, into the transform. The transform and the common
prefixes are two byte sequences that a round reads from front to back and writes anew.
"""

from __future__ import annotations

import numpy as np

#: Stands for the end of a string. No UTF-8 text has this byte.
END = 255


def build(texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform, and what each of its rows has in common with the row before it.

    Row ``i`` of ``texts`` has string ``i`` in its first ``sizes[i]`` bytes; a string has 1 to 254 bytes. The first
    rows of the transform stand for the empty suffixes, in the order of the strings.
    """
    strings = len(texts)
    active = np.arange(strings)
    rows = active.copy()  # of the suffix that was put in last, always ascending
    transform, common = texts[active, sizes - 1], np.zeros(strings, np.uint8)
    taken = 1
    while len(active):
        ordered, bits = _by_symbol(transform)
        before = transform[rows]
        at = np.searchsorted(ordered, before.astype(ordered.dtype) << bits | rows.astype(ordered.dtype))
        new = strings + at
        sharing = _shared(common, ordered, bits, before, at - 1, rows, False)
        follows = _shared(common, ordered, bits, before, at + 1, rows, True)
        kept = np.ones(len(transform) + len(new), bool)
        kept[new] = False
        going = sizes[active] > taken
        symbols = np.where(going, texts[active, sizes[active] - taken - 1], END).astype(np.uint8)
        transform, common = _merged(transform, kept, new, symbols), _merged(common, kept, new, sharing)
        behind = new + 1 < len(kept)
        common[new[behind] + 1] = follows[behind]
        ascending = np.argsort(before, kind="stable")
        ascending = ascending[going[ascending]]
        active, rows = active[ascending], new[ascending]
        taken += 1
    return transform, common


def _by_symbol(transform: np.ndarray) -> tuple[np.ndarray, int]:
    """All rows by the symbol that comes before their suffix: sorted numbers with the row in the low bits, and how many these are."""
    kind, bits = (np.uint32, 24) if len(transform) <= 1 << 24 else (np.uint64, 32)
    ordered = transform.astype(kind) << bits | np.arange(len(transform), dtype=kind)
    ordered.sort()  # of plain numbers, which is much faster than finding an order
    return ordered, bits


def _merged(old: np.ndarray, kept: np.ndarray, new: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(kept), np.uint8)
    out[kept] = old
    out[new] = values
    return out


def _shared(common: np.ndarray, ordered: np.ndarray, bits: int, symbols: np.ndarray, beside: np.ndarray,
            rows: np.ndarray, after: bool) -> np.ndarray:
    """Symbols that suffixes share with a neighbour when both get one more in front.

    The suffixes are in ascending ``rows`` and get ``symbols``. Their neighbours are at ``beside`` in ``ordered``, all
    before or all ``after`` them.
    """
    inside = (beside >= 0) & (beside < len(ordered))
    found = ordered[np.where(inside, beside, 0)]
    chosen = np.flatnonzero(inside & (found >> bits == symbols))[::-1]  # backwards, so that each gap between two ranges is empty
    out = np.zeros(len(rows), np.uint8)
    if len(chosen):
        other = (found[chosen] & ((1 << bits) - 1)).astype(np.int64)
        ends = (rows[chosen], other) if after else (other, rows[chosen])
        out[chosen] = np.minimum.reduceat(np.append(common, np.uint8(0)), np.stack(ends, axis=1).ravel() + 1)[::2] + 1
    return out


def suffix_rows(transform: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, string and first symbol of every suffix with ``length`` symbols at least, by walks from the strings' ends."""
    ordered, bits = _by_symbol(transform)
    place = np.empty(len(transform), np.int64)
    place[ordered & ((1 << bits) - 1)] = np.arange(len(transform))
    strings = np.arange(len(sizes))
    rows, found = strings, []
    for taken in range(1, int(sizes.max()) + 1):
        going = sizes[strings] >= taken
        strings, rows = strings[going], len(sizes) + place[rows[going]]
        if taken >= length:
            found.append((rows, strings, sizes[strings] - taken))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def earliest(texts: np.ndarray, sizes: np.ndarray, first: np.ndarray, step: int, length: int) -> np.ndarray:
    """For each window of ``length`` symbols, the least place of an equal one.

    A window that starts at symbol ``k`` of string ``i`` has the place ``first[i] + k * step``. Returns an array with
    a row for each string and a column for each ``k``; every string has a window at least.
    """
    transform, common = build(texts, sizes)
    rows, strings, starts = suffix_rows(transform, sizes, length)
    places = np.full(len(transform), np.iinfo(np.int64).max)
    places[rows] = first[strings] + starts * step
    opens = common < length
    least = np.minimum.reduceat(places, np.flatnonzero(opens))
    out = np.zeros((len(sizes), int(sizes.max()) - length + 1), np.int64)
    out[strings, starts] = least[(np.cumsum(opens) - 1)[rows]]
    return out
