"""Byte-pair merging with segment trees over the ranks of adjacent pairs, one tree for each word of a batch."""

from __future__ import annotations

import numpy as np

NEVER = np.int64(1) << np.int64(62)
#: Words with more symbols take several merges at once.
LONG = 64


class Merges:
    """Looks up the rank of pairs of ids and the id that a rank's merge makes."""

    def __init__(self, ranked: list[tuple[int, int, int]]):
        """``ranked``: left, right and merged id, by rank."""
        table = np.array(ranked, np.int64).reshape(-1, 3)
        codes = table[:, 0] << 32 | table[:, 1]
        self.order = np.argsort(codes, kind="stable")
        self.codes = np.append(codes[self.order], NEVER)
        self.order = np.append(self.order, 0)
        self.made = table[:, 2]
        # whether no pair with the new id has a lower rank, so that a merge never changes what is merged next
        least = np.full(int(table.max(initial=0)) + 1, NEVER)
        for side in (0, 1):
            np.minimum.at(least, table[:, side], np.arange(len(table)))
        self.in_turn = least[self.made] > np.arange(len(table))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; NEVER for those that don't merge, such as any with a negative id."""
        codes = left << 32 | right
        at = np.searchsorted(self.codes[:-1], codes)
        return np.where((self.codes[at] == codes) & (left >= 0) & (right >= 0), self.order[at], NEVER)


def merge_words(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge the leftmost pair of lowest rank of each word until none can merge.

    ``symbols`` has a word in each row, ids first and -1 behind them; merged-away places become -1.
    Leaf ``i`` of a row's tree holds the rank of the pair that starts at symbol ``i``, joined with ``i``:
    the least value of the tree, at its root, is the leftmost pair of the lowest rank. A merge changes three
    leaves, each along one path to the root. All words with a pair left take a merge in each round; long words take
    all merges of their lowest rank at once where that gives the same ids.
    """
    words, n = symbols.shape
    width = 1 << max(1, int(n - 1).bit_length())
    symbols = np.concatenate([symbols.astype(np.int64), np.full((words, width + 1 - n), -1)], axis=1)
    place = np.arange(width)
    tree = np.full((words, 2 * width), NEVER)
    first = merges.ranks(symbols[:, :-1], symbols[:, 1:])
    tree[:, width:] = np.where(first == NEVER, NEVER, first * width + place)
    node = width
    while node > 1:
        node //= 2
        tree[:, node : 2 * node] = np.minimum(tree[:, 2 * node : 4 * node : 2], tree[:, 2 * node + 1 : 4 * node : 2])
    after = np.tile(np.arange(1, width + 2), (words, 1))  # the last column stands for the end of the word
    before = np.tile(np.arange(-1, width), (words, 1))
    active = np.flatnonzero(tree[:, 1] != NEVER)
    while len(active):
        rows, at = active, tree[active, 1] % width
        if width > LONG:
            rows, at = _all_lowest(tree, active, after, merges)
        made, gone = merges.made[tree[rows, width + at] // width], after[rows, at]
        following = np.minimum(after[rows, gone], width)
        symbols[rows, at], symbols[rows, gone] = made, -1
        after[rows, at], before[rows, following] = following, at
        previous = before[rows, at]
        ahead = merges.ranks(made, symbols[rows, following])
        behind = np.where(previous >= 0, merges.ranks(symbols[rows, previous], made), NEVER)
        tree[rows, width + gone] = NEVER
        tree[rows, width + at] = np.where(ahead == NEVER, NEVER, ahead * width + at)
        some = np.flatnonzero(previous >= 0)
        tree[rows[some], width + previous[some]] = np.where(behind == NEVER, NEVER, behind * width + previous)[some]
        for leaf in (gone, at, np.maximum(previous, 0)):
            node = width + leaf
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        active = active[tree[active, 1] != NEVER]
    return symbols[:, :n]


def _all_lowest(tree: np.ndarray, active: np.ndarray, after: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every pair of each row's lowest rank, from the left, without those that overlap a chosen one.

    Only the leftmost, where its merge may make a pair of lower rank.
    """
    width = tree.shape[1] // 2
    rank = tree[:, 1] // width
    rows, node = active, np.ones(len(active), np.int64)
    while node[0] < width:  # down to the leaves, from left to right
        rows, node = np.repeat(rows, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
        found = tree[rows, node] // width == rank[rows]
        rows, node = rows[found], node[found]
    at = node - width
    starts = np.append(True, rows[1:] != rows[:-1])
    overlaps = np.append(False, after[rows[:-1], at[:-1]] == at[1:]) & ~starts  # of equal symbols in a row
    nth = np.arange(len(at))
    nth -= np.maximum.accumulate(np.where(overlaps, 0, nth))
    chosen = np.where(merges.in_turn[rank[rows]], nth % 2 == 0, starts)
    return rows[chosen], at[chosen]
