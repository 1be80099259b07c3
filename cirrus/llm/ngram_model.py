"""Language-model scores from a Bloom filter of quantised n-gram counts.

Counts of words and word pairs over the whole training corpus are rounded down to powers of two.
The filter holds one entry for every power up to an n-gram's count, so asking for ever higher
powers until one is missing gives the count back, from about a byte and a half per n-gram. The
filter is built in segments on the executors and broadcast; its size follows the corpus up to a
set bound. Past that it holds the n-grams above the least count that fits, and the rarer ones of
each text come from a join with the count table: its error rate is the same for every corpus.

Exact counts, for the unigram baseline, come from two places: the most frequent words from a
bounded broadcast table, all others from a join of their occurrences with the count table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.texts import Numbers, blocks, staged, text_function

# Stands for the end of a text, and for what precedes its first word.
END = 2
BITS_PER_ENTRY = 12
PROBE_BITS = 4
SEGMENT_SHIFT = 52

# Words whose hash and counts a worker remembers, and n-grams it counts before passing them on.
KNOWN_WORDS = 250_000
HELD_NGRAMS = 3_000_000


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes with the last bit clear; no word gets the value of :data:`END`."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64) & ~np.uint64(1)
    return np.where(hashes <= END, np.uint64(4), hashes)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of word pairs; their last bit is set, which tells them from words."""
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)


class _Words:
    """Numbers the words of texts, and keeps an array of values for each number."""

    def __init__(self, describe):
        self.describe = describe
        self._forget()

    def _forget(self) -> None:
        self.number = Numbers(start=1)
        self.values = self.describe(np.array([END], dtype=np.uint64))

    def read(self, texts: list[str]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Values of every token, end tokens included, and the number of tokens of each text."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        split = [t.encode().lower().split() for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split)) + 1
        at = np.zeros(sizes.sum(), dtype=np.int64)
        inside = np.ones(len(at), dtype=bool)
        inside[np.cumsum(sizes) - 1] = False
        at[inside] = self.number.of(split)
        if self.number.new:
            described = self.describe(_word_hashes(self.number.new))
            self.values = tuple(np.concatenate(v) for v in zip(self.values, described, strict=True))
            self.number.new = []
        return tuple(v[at] for v in self.values), sizes


def _before(tokens: np.ndarray, end: float | int) -> np.ndarray:
    """What precedes each token. Texts follow each other, so the first word follows an end."""
    return np.concatenate([np.array([end], dtype=tokens.dtype), tokens[:-1]])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word and word pair in the texts, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = _Words(lambda hashes: (hashes,)), [], 0

        def passed_on() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], names=["key", "n"])

        for batch in batches:
            for block in blocks(batch.column(0).to_pylist()):
                (tokens,), _ = words.read(block)
                held += [tokens, _pair_keys(_before(tokens, END), tokens)]
                size += 2 * len(tokens)
                if size > HELD_NGRAMS:
                    yield passed_on()
                    held, size = [], 0
        if held:
            yield passed_on()

    counts = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "key long, n long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


class CountFilter:
    """The filter's 64-bit words. All entries of a key lie in one word, chosen by its first bits."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.shift = np.uint64(64 - (len(words).bit_length() - 1))

    @staticmethod
    def masks(keys: np.ndarray, power: int | np.ndarray) -> np.ndarray:
        mixed = _mixed(keys + np.asarray(power).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        mask = np.zeros(len(keys), dtype=np.uint64)
        for i in range(PROBE_BITS):
            mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
        return mask

    def powers(self, keys: np.ndarray) -> np.ndarray:
        """How many entries each key has: 0 if absent, else 1 + log2 of its count, rounded down."""
        found, left = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        held = self.words[keys >> self.shift]
        for power in range(1, 64):
            mask = self.masks(keys[left], power)
            left = left[held[left] & mask == mask]
            if not len(left):
                break
            found[left] = power
        return found


def _build_filter(entries: DataFrame, n_entries: int, max_bits: int) -> CountFilter:
    """``entries``: ``key`` and ``powers``. Each segment of keys fills its own part of the filter."""
    bits = min(max(n_entries * BITS_PER_ENTRY, 1 << 18), max_bits)
    # The next power of two, unless that is beyond the bound.
    rounded = 1 << (bits - 1).bit_length()
    size = (rounded if rounded <= max_bits else rounded // 2) // 64
    segments = 1 << (64 - SEGMENT_SHIFT)
    part, shift = size // segments, np.uint64(64 - (size.bit_length() - 1))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        # Many batches at once, as each segment costs some calls.
        for some in itertools.batched(batches, 100):
            table = pa.Table.from_batches(some)
            keys, powers = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
            order = np.argsort(keys)
            keys, powers = keys[order], powers[order]
            owner = (keys >> np.uint64(SEGMENT_SHIFT)).astype(np.int64)
            for start, stop in zip(starts := np.flatnonzero(np.diff(owner, prepend=-1)), [*starts[1:], len(owner)], strict=True):
                words = filled.setdefault(int(owner[start]), np.zeros(part, dtype=np.uint64))
                own, most = keys[start:stop], powers[start:stop]
                for power in range(1, int(most.max()) + 1):
                    chosen = own[most >= power]
                    np.bitwise_or.at(words, (chosen >> shift).astype(np.int64) - int(owner[start]) * part, CountFilter.masks(chosen, power))
        if filled:
            yield pa.RecordBatch.from_arrays([pa.array(list(filled), pa.int64()), pa.array([w.tobytes() for w in filled.values()], pa.binary())], names=["segment", "words"])

    words = np.zeros(size, dtype=np.uint64)
    placed = entries.repartition(F.shiftrightunsigned("key", SEGMENT_SHIFT))
    for row in placed.mapInArrow(fill, "segment long, words binary").toLocalIterator():
        words[row["segment"] * part : (row["segment"] + 1) * part] |= np.frombuffer(row["words"], dtype=np.uint64)
    return CountFilter(words)


def _powers() -> Column:
    """How many entries the filter has for a count: 1 + log2, rounded down."""
    return F.floor(F.log2(F.col("n") + 0.5)).cast("int") + 1


def _estimated(powers: np.ndarray) -> np.ndarray:
    """The middle of the counts that have so many powers."""
    return np.where(powers > 0, 0.75 * 2.0**powers - 0.5, 0.0)


class NgramModel:
    """Scores texts by the words and word pairs of a training corpus. Make one with :meth:`fit`.

    A-Z are lowered and words end at ASCII white space; each text closes with an end token. The
    probability of a word mixes its share of all tokens with its share of what followed the word
    before it. The second part weighs as much as repeated pairs do in the corpus, which is about
    how often a pair of a new text has been seen before; pairs seen once are stored like others.
    After a word that the corpus lacks, only the first part counts.
    """

    def __init__(self, counts: DataFrame, totals: tuple[int, int, float], table: CountFilter, held: int, frequent: pd.DataFrame, least: int):
        self.counts, (self.tokens, self.distinct, self.paired), self.held, self.least = counts, totals, held, least
        self.shared = counts.sparkSession.sparkContext.broadcast((table, frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    @classmethod
    def fit(cls, docs: DataFrame, max_bits: int = 1 << 30, frequent_words: int = 1_000_000) -> NgramModel:
        """Counts the whole corpus. ``max_bits`` (2**18 or more) bounds the filter, ``frequent_words`` the exact table."""
        is_pair = F.col("key").bitwiseAND(F.lit(1)) == 1
        counts = staged(count_ngrams(docs), "ngram-counts")
        sizes = counts.groupBy(is_pair.alias("pair"), _powers().alias("powers")).agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n")).collect()
        tokens, distinct = (sum(r[c] for r in sizes if not r["pair"]) for c in ("n", "keys"))
        paired = min(0.9, sum(r["n"] for r in sizes if r["pair"] and r["powers"] > 1) / max(tokens, 1))
        # The least power of two that few enough words reach.
        words = sorted(((r["powers"], r["keys"]) for r in sizes if not r["pair"]), reverse=True)
        reached, least = 0, 1 << 62
        for power, keys in words:
            if (reached := reached + keys) > frequent_words:
                break
            least = 1 << (power - 1)
        # The least number of powers from which on all n-grams fit into the filter.
        room, entries, held = (1 << (max_bits.bit_length() - 1)) // BITS_PER_ENTRY, 0, 64
        for power in range(63, 0, -1):
            if (more := entries + sum(power * r["keys"] for r in sizes if r["powers"] == power)) > room:
                break
            entries, held = more, power
        table = _build_filter(counts.select("key", _powers().alias("powers")).where(F.col("powers") >= held), entries, max_bits)
        frequent = counts.where(~is_pair & (F.col("n") >= least)).toArrow().sort_by("key").to_pandas()
        return cls(counts, (tokens, distinct, paired), table, held, frequent, least)

    def score(self, docs: DataFrame, *keep: str) -> DataFrame:
        """Scores every whole text; null counts as empty.

        Returns the columns ``keep`` of each row with ``n_tokens``, ``n_known`` (tokens in the
        training corpus), ``train_tokens``, ``base_score`` (log10 probability by exact word
        counts, 0.1 added to each) and ``score`` (log10 probability by the filter).
        """
        shared, size, paired = self.shared, self.tokens + 0.1 * (self.distinct + 1), self.paired
        state: dict = {}

        def describe(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
            """Hash, estimated count and exact count (-1 if not among the frequent words)."""
            table, keys, exact = shared.value
            estimate = _estimated(table.powers(hashes))
            signed = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(keys, signed), max(len(keys) - 1, 0))
            found = exact[at] if len(keys) else np.zeros(len(hashes), dtype=np.int64)
            return hashes, estimate, np.where(keys[at] == signed, found, -1) if len(keys) else found - 1

        def read(texts: list[str]) -> tuple[np.ndarray, ...]:
            """Hash, estimated and exact count of each token, the key and estimate of its pair, and all sizes."""
            (hashes, estimate, exact), sizes = state.setdefault("words", _Words(describe)).read(texts)
            keys = _pair_keys(_before(hashes, END), hashes)
            return hashes, estimate, exact, keys, _estimated(shared.value[0].powers(keys)), sizes

        def absent(texts: list[str]) -> pd.Series:
            hashes, estimate, _, keys, pairs, sizes = read(texts)
            ends = np.cumsum(sizes)
            parts = [(slice(end - n, end)) for n, end in zip(sizes, ends, strict=True)]
            return pd.Series([np.unique(np.concatenate([hashes[p][estimate[p] == 0], keys[p][pairs[p] == 0]])).view(np.int64) for p in parts])

        def rate(texts: list[str], *rare: list[np.ndarray | None]) -> pd.DataFrame:
            hashes, estimate, exact, keys, pairs, sizes = read(texts)
            if rare:
                known, powers = (np.concatenate([np.zeros(0, dtype=np.int64), *[part for part in parts if part is not None]]) for parts in rare)
                known, first = np.unique(known.astype(np.int64).view(np.uint64), return_index=True)
                counts = np.append(_estimated(powers[first]), 0.0)

                def completed(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
                    at = np.searchsorted(known, keys)
                    return np.where((found == 0) & (np.append(known, np.uint64(0))[at] == keys), counts[at], found)

                estimate, pairs = completed(hashes, estimate), completed(keys, pairs)
            starts = np.cumsum(sizes) - sizes
            # Each text closes with an end, which also precedes its first word.
            before = _before(estimate, estimate[-1])
            alone = np.minimum(1.0, (estimate + 0.1) / size)
            follows = np.minimum(1.0, pairs / np.maximum(before, 1.0))
            likely = np.where(before > 0, (1 - paired) * alone + paired * follows, alone)
            known = exact >= 0
            base = np.where(known, np.log10((np.maximum(exact, 0) + 0.1) / size), 0.0)
            others = np.split(hashes.view(np.int64)[~known], np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))[:-1])
            return pd.DataFrame(
                {
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat(known, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(np.log10(likely), starts),
                    "others": others,
                }
            )

        result = "struct<n_tokens: long, n_known: long, base_score: double, score: double, others: array<long>>"
        if self.held > 1:
            # Texts that share a hash only get each other's counts as well.
            docs = docs.select(F.struct(*keep).alias("_kept"), "text", F.xxhash64("text").alias("_hash"))
            asked = docs.select("_hash", text_function("array<long>", absent)("text").alias("keys"))
            docs = docs.join(self._rare_counts(asked), "_hash", "left")
            docs = docs.select("_kept.*", F.struct("text", "_rare").alias("_asked"))
            rated = text_function(result, rate, beside=2)("_asked.text", "_asked._rare.key", "_asked._rare.powers")
        else:
            rated = text_function(result, rate)("text")
        rows = docs.select(*keep, rated.alias("_rated")).select(*keep, "_rated.*", F.monotonically_increasing_id().alias("_row"))
        rows = staged(rows, "scored-texts")
        rare = self.counts.where((F.col("key").bitwiseAND(F.lit(1)) == 0) & (F.col("n") < self.least))
        asked = rows.select("_row", F.explode("others").alias("key")).join(rare, "key", "left")
        found = F.coalesce("n", F.lit(0))
        parts = asked.groupBy("_row").agg(F.sum(F.log10((found + 0.1) / F.lit(size))).alias("_base"), F.count("n").alias("_known"))
        return rows.join(parts, "_row", "left").select(
            *keep,
            "n_tokens",
            (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
            "score",
        )

    def _rare_counts(self, asked: DataFrame) -> DataFrame:
        """Looks up ``keys`` that the filter lacks: ``_rare`` lists those of each row that the corpus has."""
        rare = self.counts.select("key", _powers().alias("powers")).where(F.col("powers") < self.held)
        found = asked.select("_hash", F.explode("keys").alias("key")).join(rare, "key")
        return found.groupBy("_hash").agg(F.collect_set(F.struct("key", "powers")).alias("_rare"))
