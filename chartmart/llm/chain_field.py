"""A linear-chain conditional random field with two labels over words, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chartmart.llm.anchors import BYTES, FACTORS, mixed, word_hashes

#: A word's features are its beginnings of these many bytes and the whole word, A-Z in lower case.
BEGINNINGS = (4, 5, 6)
#: Numbers for the features of each beginning, and for whole words, of which there are many more.
FEATURES, WORDS = 1 << 18, 1 << 21
#: Words of a lane; lanes are multiplied out side by side and then chained.
LANE = 32
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_features(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The features of each word, a column for each beginning and one for the whole word, whose hash is in ``whole``."""
    hashes = np.full(len(starts), FACTORS[50])
    out = np.empty((len(starts), len(BEGINNINGS) + 1), np.int32)
    out[:, -1] = (mixed(whole) >> np.uint64(40)) % np.uint64(WORDS) + np.uint64(len(BEGINNINGS) * FEATURES)
    for step in range(max(BEGINNINGS)):
        at = starts + step
        inside = at < stops
        letter = np.where(inside, BYTES[text[np.minimum(at, len(text) - 1)]], np.uint64(0))
        hashes = (hashes ^ letter) * FACTORS[51]
        hashes ^= hashes >> np.uint64(31)
        if step + 1 in BEGINNINGS:
            column = BEGINNINGS.index(step + 1)
            out[:, column] = (hashes >> np.uint64(40)) % np.uint64(FEATURES) + np.uint64(column * FEATURES)
    return out


def texts_features(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words, the bytes where they start and stop, and the number of words up to each text's end."""
    text = LOWER[text]
    whole, starts, stops, word_ends = word_hashes(text, ends)
    return word_features(text, starts, stops, whole), starts, stops, word_ends


class Lanes:
    """The words of several texts in columns of ``LANE``, which stay within a text."""

    def __init__(self, ends: np.ndarray):
        sizes = np.diff(np.append(0, ends))
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(ends)), lanes)
        self.nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        first = np.append(0, ends)[owner] + self.nth * LANE
        self.place = first + np.arange(LANE)[:, None]
        self.inside = self.place < ends[owner]
        self.place = np.minimum(self.place, max(int(ends[-1]) - 1, 0))
        order = np.argsort(self.nth, kind="stable")
        self.ranks = np.split(order, np.cumsum(np.bincount(self.nth))[:-1]) if len(order) else []

    def chances(self, potentials: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward chances of both labels at each word, and the chances of the marked label.

        ``potentials`` weigh the marked label against the other at each word; ``moves`` weigh a label after another.
        A text starts as if after an unmarked word.
        """
        count = self.place.shape[1]
        weights = np.where(self.inside, potentials[self.place] if len(potentials) else 1.0, 1.0)
        whole = np.tile(np.eye(2)[:, :, None], (1, 1, count))  # how a lane turns the chances before it into those after it
        for step in range(LANE):
            whole = np.where(self.inside[step], _forward(whole, moves, weights[step]), whole)
        before, after = np.ones((2, count)), np.ones((2, count))
        for nth, lanes in enumerate(self.ranks):
            before[:, lanes] = [[1.0], [0.0]] if nth == 0 else _scaled(np.einsum("il,ijl->jl", before[:, lanes - 1], whole[:, :, lanes - 1]))
        for lanes in reversed(self.ranks[1:]):
            after[:, lanes - 1] = _scaled(np.einsum("ijl,jl->il", whole[:, :, lanes], after[:, lanes]))
        forward, backward = np.empty((2, len(potentials))), np.empty((2, len(potentials)))
        for step in range(LANE):
            inside = self.inside[step]
            before = np.where(inside, _forward(before[None], moves, weights[step])[0], before)
            forward[:, self.place[step][inside]] = before[:, inside]
        for step in reversed(range(LANE)):
            inside = self.inside[step]
            backward[:, self.place[step][inside]] = after[:, inside]
            weighted = after * np.stack([np.ones(count), weights[step]])
            after = np.where(inside, _scaled(moves @ weighted), after)
        both = forward * backward
        return forward, backward, both[1] / np.maximum(both.sum(axis=0), 1e-300)


def _scaled(chances: np.ndarray) -> np.ndarray:
    return chances / np.maximum(chances.sum(axis=0), 1e-300)


def _forward(rows: np.ndarray, moves: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Take rows of chances one word on; all rows of a lane keep one scale."""
    unmarked = rows[:, 0] * moves[0, 0] + rows[:, 1] * moves[1, 0]
    marked = (rows[:, 0] * moves[0, 1] + rows[:, 1] * moves[1, 1]) * weight
    total = np.maximum((unmarked + marked).sum(axis=0), 1e-300)
    return np.stack([unmarked / total, marked / total], axis=1)


@dataclass
class ChainField:
    weights: np.ndarray
    moves: np.ndarray

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[features].sum(axis=1) + self.weights[-1], -30, 30))

    def marked(self, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The chance of each word to be marked."""
        return Lanes(ends).chances(self.potentials(features), np.exp(self.moves))[2] if len(features) else np.zeros(0)


def fit(features: np.ndarray, ends: np.ndarray, marked: np.ndarray, turns: int = 25, rate: float = 0.4) -> ChainField:
    """Learn from words with known labels, by the gradient of the likelihood with a step size for each weight."""
    field = ChainField(np.zeros(len(BEGINNINGS) * FEATURES + WORDS + 1), np.zeros((2, 2)))
    field.weights[-1] = -2.0
    if not len(features):
        return field
    lanes = Lanes(ends)
    first = np.zeros(len(features), bool)
    first[np.append(0, ends[:-1])[np.diff(np.append(0, ends)) > 0]] = True
    inner = np.flatnonzero(~first)
    known = np.bincount(2 * marked[inner - 1] + marked[inner], minlength=4).reshape(2, 2)
    used, which = np.unique(features, return_inverse=True)
    which = which.reshape(features.shape)
    squares, move_squares = np.full(len(used) + 1, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(turns):
        moves, potentials = np.exp(field.moves), field.potentials(features)
        forward, backward, chance = lanes.chances(potentials, moves)
        wrong = marked - chance
        slope = np.append(sum(np.bincount(column, wrong, len(used)) for column in which.T), wrong.sum())
        slope -= 0.01 * np.append(field.weights[used], 0)
        later = backward[:, inner] * np.stack([np.ones(len(inner)), potentials[inner]])
        pairs = forward[:, None, inner - 1] * moves[:, :, None] * later[None]
        move_slope = known - (pairs / np.maximum(pairs.sum(axis=(0, 1)), 1e-300)).sum(axis=2)
        squares += slope**2
        move_squares += move_slope**2
        step = rate * slope / np.sqrt(squares)
        field.weights[used] += step[:-1]
        field.weights[-1] += step[-1]
        field.moves += rate * move_slope / np.sqrt(move_squares)
    return field
