"""A cuckoo filter over digests whose hits are checked against the digests themselves.

A digest has two buckets of four slots. A slot holds a 16-bit mark of it and the number of its entry in a store of
whole digests. A lookup compares marks first and reads the store only where one fits. If a batch finds no room after
many moves, the filter doubles and is filled again from the store. All work is done for whole batches.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOVES = 100


class DigestIndex:
    """Gives each live digest, four unsigned 64-bit numbers, an entry number; digests can be added and removed."""

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((buckets, 4), np.uint64)
        self.live = np.zeros(buckets, bool)
        self.used = 0
        self.random = np.random.default_rng(buckets)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.zeros((buckets, SLOTS), np.int64)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The second bucket of a digest, from its mark and first bucket alone, and the other way round."""
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & (len(self.marks) - 1))

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (digests[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16), (digests[:, 0] & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The entry of each digest, or -1."""
        marks, first = self._places(digests)
        found = np.full(len(digests), -1)
        for buckets in (first, self._other(first, marks)):
            row, slot = np.nonzero(self.marks[buckets] == marks[:, None])
            entry = self.entries[buckets[row], slot]
            same = (self.digests[entry] == digests[row]).all(axis=1)
            found[row[same]] = entry[same]
        return found

    def add(self, digests: np.ndarray) -> np.ndarray:
        """Store digests that differ from each other and from all live ones; returns their entries."""
        entries = np.arange(self.used, self.used + len(digests))
        if self.used + len(digests) > len(self.live):
            size = 2 * (self.used + len(digests))
            self.digests, self.live = np.resize(self.digests, (size, 4)), np.resize(self.live, size)
            self.live[self.used :] = False
        self.digests[entries], self.live[entries] = digests, True
        self.used += len(digests)
        if not self._settle(entries):
            self._refill()
        return entries

    def remove(self, entries: np.ndarray) -> None:
        """Take live entries out; their numbers aren't given again."""
        marks, first = self._places(self.digests[entries])
        for buckets in (first, self._other(first, marks)):
            row, slot = np.nonzero((self.marks[buckets] == marks[:, None]) & (self.entries[buckets] == entries[:, None]))
            self.marks[buckets[row], slot] = 0
        self.live[entries] = False

    def compacted(self, entries: np.ndarray) -> tuple[DigestIndex, np.ndarray]:
        """An index of the given entries alone, and their new numbers."""
        kept, same = np.unique(entries, return_inverse=True)
        index = DigestIndex()
        return index, index.add(self.digests[kept])[same]

    def _refill(self) -> None:
        """Double the filter, until all live entries of the store find room."""
        live = np.flatnonzero(self.live)
        while True:
            self._clear(2 * len(self.marks))
            if self._settle(live):
                return

    def _settle(self, entries: np.ndarray) -> bool:
        """Find a slot for each entry; those in full buckets push others on to their second bucket."""
        if len(entries) > self.marks.size:
            return False
        marks, buckets = self._places(self.digests[entries])
        for turn in range(MOVES):
            order = np.argsort(buckets, kind="stable")
            entries, marks, buckets = entries[order], marks[order], buckets[order]
            turn_in_bucket = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.marks[buckets] == 0
            fits = free & (np.cumsum(free, axis=1) == turn_in_bucket[:, None] + 1)
            row, slot = np.nonzero(fits)
            self.marks[buckets[row], slot], self.entries[buckets[row], slot] = marks[row], entries[row]
            left = ~fits.any(axis=1)
            if not left.any():
                return True
            entries, marks, buckets = entries[left], marks[left], buckets[left]
            if turn:
                pusher = np.flatnonzero(np.diff(buckets, prepend=-1))  # one for each full bucket
                at = buckets[pusher], self.random.integers(0, SLOTS, len(pusher))
                pushed = self.marks[at], self.entries[at]
                self.marks[at], self.entries[at] = marks[pusher], entries[pusher]
                marks[pusher], entries[pusher] = pushed
            buckets = self._other(buckets, marks)
        return False
