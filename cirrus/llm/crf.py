"""A linear-chain conditional random field over words.

A word's score for each label is the sum of learned weights of its features: the word itself,
its first and last one to four bytes, and its byte trigrams, hashed into one table. Transition
weights join neighbouring labels. Forward-backward turns both into the probability of each label
at each word, given the whole chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np

from cirrus.llm.texts import Numbers

FEATURES = 1 << 17
# Words whose scores a worker remembers.
KNOWN_WORDS = 100_000


def word_features(word: str) -> list[int]:
    """Table rows of a word's features; the second argument of the hash tells the kinds apart."""
    data = word.encode()
    rows = [crc32(data, 1)]
    for n in range(1, min(4, len(data)) + 1):
        rows += [crc32(data[:n], 2), crc32(data[-n:], 3)]
    rows += [crc32(data[i : i + 3], 4) for i in range(len(data) - 2)]
    return [r % FEATURES for r in rows]


class Chains:
    """Forward and backward messages of many chains laid end to end.

    ``scores``: log scores, one row per word. ``first``: true where a chain starts. All words are
    cut into stretches of ``width`` that are passed over side by side. A stretch is first passed
    once for each label it may be entered with; chaining these small matrices gives every
    stretch its true start and end, so one very long text costs no more than many short ones.
    """

    def __init__(self, scores: np.ndarray, first: np.ndarray, start: np.ndarray, moves: np.ndarray, width: int = 256):
        n, k = scores.shape
        rows = max(1, -(-n // width))
        self.start, self.moves = np.exp(start - start.max()), np.exp(moves - moves.max())
        padded = np.zeros((rows * width, k))
        padded[:n] = np.exp(scores - scores.max(axis=1, keepdims=True)) if n else 0
        padded[n:] = 1
        opens = np.ones(rows * width, dtype=bool)
        opens[:n] = first
        opens[:1] = True
        self.local = padded.reshape(rows, width, k).transpose(1, 0, 2).copy()
        self.opens = opens.reshape(rows, width).T.copy()

        through = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
        for t in range(width):
            through = self._step(through, t)
            through /= through.sum(axis=(1, 2), keepdims=True)
        enter, leave = np.ones((rows, k)), np.ones((rows, k))
        for r in range(1, rows):
            enter[r] = enter[r - 1] @ through[r - 1]
            enter[r] /= enter[r].sum()
        for r in range(rows - 2, -1, -1):
            leave[r] = through[r + 1] @ leave[r + 1]
            leave[r] /= leave[r].sum()

        self.ahead, self.behind = np.empty_like(self.local), np.empty_like(self.local)
        message = enter[:, None, :]
        for t in range(width):
            message = self._step(message, t)
            message /= message.sum(axis=2, keepdims=True)
            self.ahead[t] = message[:, 0]
        self.behind[-1] = leave
        for t in range(width - 1, 0, -1):
            coming = self.local[t] * self.behind[t]
            back = np.where(self.opens[t][:, None], (coming @ self.start)[:, None], coming @ self.moves.T)
            self.behind[t - 1] = back / back.sum(axis=1, keepdims=True)
        self.n = n

    def _step(self, message: np.ndarray, t: int) -> np.ndarray:
        moved = message @ self.moves
        opens = self.opens[t]
        if opens.any():
            moved[opens] = message[opens].sum(axis=2, keepdims=True) * self.start
        return moved * self.local[t][:, None, :]

    def _flat(self, values: np.ndarray) -> np.ndarray:
        return values.transpose(1, 0, 2).reshape(-1, values.shape[2])[: self.n]

    def marginals(self) -> np.ndarray:
        """Probability of each label at each word."""
        both = self._flat(self.ahead * self.behind)
        return both / both.sum(axis=1, keepdims=True)

    def expected_moves(self, first: np.ndarray) -> np.ndarray:
        """Expected number of times each label follows each other one."""
        before, after = self._flat(self.ahead)[:-1], self._flat(self.local * self.behind)[1:]
        inside = ~first[1:]
        before, after = before[inside], after[inside]
        total = np.einsum("ni,ij,nj->n", before, self.moves, after)
        return self.moves * ((before / total[:, None]).T @ after)


class WordTagger:
    """Labels words in context. Make one with :meth:`fit`; it can be sent to workers."""

    def __init__(self, labels: Sequence[str], weights: np.ndarray, start: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.start, self.moves = list(labels), weights.astype(np.float32), start, moves
        self._forget()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "table")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.table = np.empty((0, len(self.labels)))

    def _scores(self, chains: list[list[str]]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = self.known.of(chains)
        if self.known.new:
            rows = [word_features(w) for w in self.known.new]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            self.table = np.concatenate([self.table, np.add.reduceat(self.weights[np.concatenate(rows)], starts, axis=0)])
            self.known.new = []
        return self.table[at]

    def tag(self, chains: list[list[str]]) -> list[np.ndarray]:
        """For each chain of words, the probability of every label at every word."""
        ends = np.cumsum([len(c) for c in chains])
        if not len(ends) or not ends[-1]:
            return [np.empty((0, len(self.labels))) for _ in chains]
        first = np.zeros(ends[-1] + 1, dtype=bool)
        first[[0, *ends]] = True
        return np.split(Chains(self._scores(chains), first[:-1], self.start, self.moves).marginals(), ends[:-1])

    @classmethod
    def fit(cls, chains: list[tuple[list[str], list[str]]], steps: int = 60, rate: float = 0.15, decay: float = 1e-4) -> WordTagger:
        """Learns from chains of words with a label for each, by gradient ascent on the log-likelihood."""
        chains = [c for c in chains if c[0]]
        labels = sorted({label for _, given in chains for label in given})
        number = {label: i for i, label in enumerate(labels)}
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in chains for w in words))}
        at = np.array([distinct[w] for words, _ in chains for w in words])
        given = np.array([number[label] for _, marks in chains for label in marks])
        first = np.zeros(len(at), dtype=bool)
        first[np.cumsum([0, *(len(words) for words, _ in chains[:-1])])] = True

        rows = [word_features(w) for w in distinct]
        owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        used, features = np.unique(np.concatenate(rows), return_inverse=True)
        starts = np.cumsum([0, *map(len, rows[:-1])])
        k, n = len(labels), len(at)
        truth = np.eye(k)[given]
        seen_start = truth[first].sum(axis=0)
        seen_moves = truth[:-1][~first[1:]].T @ truth[1:][~first[1:]]
        values = [np.zeros((len(used), k)), np.zeros(k), np.zeros((k, k))]
        speed, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            weights, start, moves = values
            scores = np.add.reduceat(weights[features], starts, axis=0)
            messages = Chains(scores[at], first, start, moves)
            likely = messages.marginals()
            error = truth - likely
            by_word = np.stack([np.bincount(at, error[:, j], len(rows)) for j in range(k)], axis=1)
            by_feature = np.stack([np.bincount(features, by_word[owner, j], len(used)) for j in range(k)], axis=1)
            slopes = [by_feature, seen_start - likely[first].sum(axis=0), seen_moves - messages.expected_moves(first)]
            for i, slope in enumerate(slopes):
                slope = slope / n - decay * values[i] / len(chains)
                speed[i] = 0.9 * speed[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope**2
                values[i] = values[i] + rate * speed[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
        table = np.zeros((FEATURES, k))
        table[used] = values[0]
        return cls(labels, table, values[1], values[2])
