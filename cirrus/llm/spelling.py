"""Spelling variants: frequent words grouped with the rarer words one edit away from them.

A word is described by how often it has each letter. One replaced letter changes such a vector
by one letter more and one fewer, one inserted letter by one more: at most two steps in all. So
k-d trees over the vectors, one for each word length, give the few words that may be near; their
letters are then compared in order. Vocabularies too large for one task are cut into cells by
the upper levels of such a tree, and a word is looked up in every cell its neighbours may be in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.texts import staged

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words of one length that a task searches at once, and words drawn to cut up larger lengths.
CELL_WORDS = 20_000
SAMPLE = 200_000

_LEAF = 32
_PAIRS = 1 << 17  # word pairs compared at once
# Accented letters share six places: that can only bring vectors closer.
_PLACE = np.array([code - 97 if 97 <= code < 123 else 26 + code % 6 for code in range(256)])
_DIMENSIONS = 32


def letter_codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter."""
    places = _PLACE[codes] + _DIMENSIONS * np.arange(len(codes))[:, None]
    counts = np.bincount(places.ravel(), minlength=_DIMENSIONS * len(codes))
    return np.minimum(counts, 30_000).astype(np.int16).reshape(-1, _DIMENSIONS)


class Box(NamedTuple):
    """A node of a k-d tree: bounds of its vectors, and either two parts or its members."""

    low: np.ndarray
    high: np.ndarray
    parts: tuple
    members: np.ndarray


def grow(vectors: np.ndarray, size: int, members: np.ndarray | None = None, bounds: tuple | None = None) -> Box:
    """A k-d tree with leaves of up to ``size`` vectors, more only where they are all equal.

    Boxes fit their vectors tightly, or, given ``bounds``, together fill the space within them,
    so that every other vector has its place too.
    """
    members = np.arange(len(vectors)) if members is None else members
    own = vectors[members]
    low, high = own.min(axis=0), own.max(axis=0)
    box = Box(*(bounds or (low, high)), (), members)
    if len(members) <= size or (low == high).all():
        return box
    split = int(np.argmax(own.var(axis=0)))
    cut = min(int(np.median(own[:, split])), int(high[split]) - 1)
    left = own[:, split] <= cut
    halves = (None, None)
    if bounds:
        below, above = bounds[1].copy(), bounds[0].copy()
        below[split], above[split] = cut, cut + 1
        halves = (bounds[0], below), (above, bounds[1])
    return box._replace(parts=(grow(vectors, size, members[left], halves[0]), grow(vectors, size, members[~left], halves[1])))


def leaves(box: Box) -> list[Box]:
    return [leaf for part in box.parts for leaf in leaves(part)] if box.parts else [box]


def search(box: Box, vectors: np.ndarray, more: int, fewer: int, rows: np.ndarray | None = None) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves that may hold a vector with up to ``more`` letters added and ``fewer`` taken away.

    Yields each such leaf with the rows of ``vectors`` that reach it.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    near = (np.maximum(box.low - own, 0).sum(axis=1) <= more) & (np.maximum(own - box.high, 0).sum(axis=1) <= fewer)
    rows = rows[near]
    if not len(rows):
        return
    if not box.parts:
        yield box, rows
    for part in box.parts:
        yield from search(part, vectors, more, fewer, rows)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one replaced or, if ``b`` is longer, inserted letter."""
    same = a == b[:, : a.shape[1]]
    if a.shape[1] == b.shape[1]:
        return (~same).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a word and another, as long or longer by one, that are one edit apart."""
    if not words or not others:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = letter_codes(words), letter_codes(others)
    counts, tree = letter_counts(a), letter_counts(b)
    found = []
    for leaf, rows in search(grow(tree, _LEAF), counts, 1, int(a.shape[1] == b.shape[1])):
        step = max(1, _PAIRS // len(leaf.members))
        for start in range(0, len(rows), step):
            some = rows[start : start + step]
            close = np.maximum(tree[leaf.members] - counts[some, None], 0).sum(axis=2) <= 1
            left, right = np.nonzero(close)
            left, right = some[left], leaf.members[right]
            kept = one_edit(a[left], b[right])
            found.append((left[kept], right[kept]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2


def word_counts(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``fewest`` times or more: ``word`` and ``n``.

    Words are unbroken runs of Latin letters, of which A-Z are lowered. A null text has none.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("word"))
    counted = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lowered = counted.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.where(F.col("n") >= fewest)


def _cells(words: DataFrame, lengths: dict[int, int], cell_words: int) -> dict[int, Box]:
    """Trees that cut each large length into cells of about ``cell_words`` words.

    They are grown from a sample, which decides where lengths are cut and not what is found.
    """
    large = [size for size, count in lengths.items() if count > cell_words]
    if not large:
        return {}
    drawn: dict[int, list[str]] = {}
    share = min(1.0, SAMPLE / sum(lengths[size] for size in large))
    for row in words.select("word").where(F.length("word").isin(large)).sample(share, seed=1).collect():
        drawn.setdefault(len(row["word"]), []).append(row["word"])
    space = np.zeros(_DIMENSIONS, np.int16), np.full(_DIMENSIONS, 30_000, np.int16)
    return {
        size: grow(letter_counts(letter_codes(some)), max(1, len(some) * cell_words // lengths[size]), bounds=space)
        for size, some in drawn.items()
    }


def visits(words: list[str], tree: Box | None, at_home: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray | bool]]:
    """The cells in which words of one length are looked up: cell, places of the words, and which live there.

    Words ``at_home`` have the length of the tree's words; others are shorter by one letter.
    """
    if tree is None:
        yield 0, np.arange(len(words)), at_home
        return
    counts = letter_counts(letter_codes(words))
    numbers = {id(leaf): i for i, leaf in enumerate(leaves(tree))}
    home = np.full(len(words), -1)
    if at_home:
        for leaf, rows in search(tree, counts, 0, 0):
            home[rows] = numbers[id(leaf)]
    for leaf, rows in search(tree, counts, 1, int(at_home)):
        yield numbers[id(leaf)], rows, home[rows] == numbers[id(leaf)]


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each of the distinct words that has near ones: how many, and the most frequent.

    Returns ``word``, ``n_near`` and ``nearest``: a struct of minus the near word's count and the
    ``form`` itself, so that the least is the most frequent one and, of equals, the first in
    code-point order. ``words`` is read several times, so it should be stored.
    """
    lengths = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    cells = _cells(words, lengths, cell_words)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, n = np.array(frame["word"].tolist(), dtype=object), frame["n"].to_numpy()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for target in {size, size + 1} & lengths.keys():
                    for cell, some, own in visits(words[rows].tolist(), cells.get(target), target == size):
                        yield pd.DataFrame({"word": words[rows[some]], "n": n[rows[some]], "size": target, "cell": cell, "own": own})

    def match(group: pd.DataFrame) -> pd.DataFrame:
        words, counts = group["word"].tolist(), group["n"].to_numpy()
        same = group["word"].str.len().to_numpy() == group["size"].to_numpy()
        level, shorter, own = np.flatnonzero(same), np.flatnonzero(~same), np.flatnonzero(group["own"])
        there = [words[i] for i in own]
        left, right = near_pairs([words[i] for i in level], there)
        short, long = near_pairs([words[i] for i in shorter], there)
        word = np.concatenate([level[left], shorter[short], own[long]])
        near = np.concatenate([own[right], own[long], shorter[short]])
        order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])), np.int64)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        best = np.full(len(words), len(words))
        np.minimum.at(best, word, rank[near])
        n_near = np.bincount(word, minlength=len(words))
        found = np.flatnonzero(n_near)
        if not len(found):
            return pd.DataFrame()
        nearest = order[best[found]]
        return pd.DataFrame({"word": [words[i] for i in found], "n_near": n_near[found], "m": -counts[nearest], "form": [words[i] for i in nearest]})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, size int, cell int, own boolean")
    matched = dealt.groupBy("size", "cell").applyInPandas(match, "word string, n_near long, m long, form string")
    return matched.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("m", "form")).alias("nearest"))


def spelling_variants(words: DataFrame, ratio: int = 5, cell_words: int = CELL_WORDS) -> DataFrame:
    """Groups words with the much more frequent words they are one edit away from.

    ``words`` holds distinct ``word`` values of Latin letters and their counts ``n``. A word's
    ``form`` is its most frequent near word if that is at least ``ratio`` (2 or more) times as
    frequent, else null; ``form_n`` is that word's count. ``root`` is where following the forms
    ends, the word itself if it has none. ``n_near`` counts the near words. An empty table gives an
    empty result.
    """
    words = staged(words.select("word", "n"), "words")
    joined = words.join(near_words(words, cell_words), "word", "left")
    common = -F.col("nearest.m") >= ratio * F.col("n")
    rows = staged(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("nearest.form")).alias("form"), F.when(common, -F.col("nearest.m")).alias("form_n")
        ),
        "word-forms",
    )
    # Counts grow by the ratio with every step, so no path has more steps than fit 64 bits.
    paths = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        paths = staged(paths.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "word-roots")
    return rows.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
