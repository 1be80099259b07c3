"""Phrase mining: word pairs and triples that stand together more often than their parts suggest.

Counting every distinct phrase of a large corpus exactly would need a table many times its size,
though few phrases are frequent. So the texts are read twice. The first pass hashes all phrases
and sends them, in compact lists, to hash partitions, where Misra-Gries summaries are merged. A
summary whose capacity exceeds the partition's mass divided by the threshold cannot lose a
frequent phrase. The second pass counts the phrases that survived exactly, by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.texts import Numbers, give_back_memory, held, staged

UNKNOWN = "und"
MAX_WORDS = 3

# Text bytes a task counts together; one longer text still comes whole.
CHUNK_BYTES = 8_000_000
# Phrase places for each hash partition, which bounds the memory of merging one.
PLACES = 8_000_000
# Summaries have this many times the capacity they need, so that few rare phrases get through.
SLACK = 4
# Size of the table of survivors that workers hold. Past about this many survivors more rare
# phrases are counted in the second pass as well; the result stays the same.
FILTER_BITS = 1 << 27

_BREAK = b"\xff"  # never part of UTF-8
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)
_ID_BITS = 21  # three word numbers fit one 64-bit key
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, run together into long stretches with a break between texts."""
    kept: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            kept.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from ((key, b"\n".join(parts)) for key, parts in kept.items())
                kept, size = {}, 0
    yield from ((key, b"\n".join(parts)) for key, parts in kept.items())


def _phrase_counts(text: bytes) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Counts the phrases of 1 to 3 words: the words, and for each length a table of word numbers and counts."""
    numbers = Numbers()
    numbers[_BREAK]  # gets number 0
    all_ids = numbers.of([text.lower().translate(_PIECES).replace(_BREAK, b" \xff ").split()])
    words = np.array(list(numbers), dtype=object)
    step = (1 << _ID_BITS) - MAX_WORDS
    for start in range(0, len(all_ids), step):
        # Phrases start within the step and may end just after it.
        used, ids = np.unique(np.append(all_ids[start : start + step + MAX_WORDS - 1], [0] * (MAX_WORDS - 1)), return_inverse=True)
        own = words[used]
        first = ids[: min(step, len(all_ids) - start)].astype(np.int64)
        key, whole = first, first > 0
        for length in range(1, MAX_WORDS + 1):
            if length > 1:
                after = ids[length - 1 : length - 1 + len(first)]
                key, whole = key << _ID_BITS | after, whole & (after > 0)
            found, counts = np.unique(key[whole], return_counts=True)
            parts = [found >> (_ID_BITS * i) & ((1 << _ID_BITS) - 1) for i in reversed(range(length))]
            yield own, np.stack(parts), counts


def _hashes(lang: str, words: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase with its language."""
    used, places = np.unique(parts, return_inverse=True)
    known = np.fromiter(map(xxhash.xxh64_intdigest, words[used]), np.uint64, len(used))
    state = np.full(parts.shape[1], xxhash.xxh64_intdigest(lang), np.uint64)
    for column in places.reshape(parts.shape):
        state = (state ^ known[column]) * _ODD
        state ^= state >> np.uint64(29)
    return state


def merge_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merges Misra-Gries summaries (keys and counts) into one of at most ``capacity`` keys.

    Also returns what was taken off the counts: no key's count is too low by more, and a key
    that is missing had no higher one.
    """
    keys, places = np.unique(np.concatenate([k for k, _ in summaries]), return_inverse=True)
    counts = np.bincount(places, np.concatenate([c for _, c in summaries]), len(keys)).astype(np.int64)
    if len(keys) <= capacity:
        return keys, counts, 0
    taken = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    left = counts > taken
    return keys[left], counts[left] - taken, taken


def frequent_keys(summaries: list[tuple[np.ndarray, np.ndarray]], threshold: int, slack: int = SLACK) -> np.ndarray:
    """All keys whose counts may add up to ``threshold``; none that reaches it is missing."""
    capacity = slack * (sum(int(c.sum(dtype=np.int64)) for _, c in summaries) // threshold + 1)
    keys, counts, error = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    waiting, size = [], 0
    for i, summary in enumerate(summaries, 1):
        waiting.append(summary)
        size += len(summary[0])
        if size > capacity or i == len(summaries):
            keys, counts, taken = merge_summaries([(keys, counts), *waiting], capacity)
            error += taken
            waiting, size = [], 0
    return keys[counts + error >= threshold]


def _survivors(rows: DataFrame, threshold: int) -> np.ndarray:
    """A bit table (packed) in which the places of all phrases that may be frequent are set."""
    n_bytes = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, min(n_bytes // 2 // PLACES + 1, FILTER_BITS // 8))
    width = -(-FILTER_BITS // n_parts // 8) * 8

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held(__name__)
        for lang, text in _chunks(batches):
            for words, parts, counts in _phrase_counts(text):
                hashes = _hashes(lang, words, parts)
                part = (hashes >> np.uint64(32)) % np.uint64(n_parts)
                order = np.argsort(part, kind="stable")
                # Counts matter up to the threshold only, so hot phrases weigh no partition down.
                keys, few = hashes[order].astype(np.uint32), np.minimum(counts[order], threshold).astype(np.uint32 if threshold > 255 else np.uint8)
                ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=n_parts))
                starts = np.append(0, ends[:-1])
                filled = np.flatnonzero(ends > starts)
                cuts = [slice(starts[p], ends[p]) for p in filled]
                columns = [filled, [keys[c].tobytes() for c in cuts], [few[c].tobytes() for c in cuts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "counts"])
        give_back_memory()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        kind = np.uint32 if threshold > 255 else np.uint8
        keys = frequent_keys([(np.frombuffer(k, np.uint32), np.frombuffer(c, kind)) for k, c in zip(group["keys"], group["counts"], strict=True)], threshold)
        bits = np.zeros(width, bool)
        bits[keys % np.uint32(width)] = True
        found = pd.DataFrame({"part": group["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})
        del group, keys
        give_back_memory()
        return found

    summaries = rows.mapInArrow(summarize, "part long, keys binary, counts binary")
    table = np.zeros((n_parts, width // 8), np.uint8)
    for part, bits in summaries.groupBy("part").applyInPandas(merge, "part long, bits binary").collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table


def phrase_counts(docs: DataFrame, threshold: int = 10) -> DataFrame:
    """Exact counts of all phrases of 1 to 3 words that occur ``threshold`` times in a language.

    A-Z are lowered. Phrases do not cross ``. , ; : ! ?`` or line breaks; spaces and tabs part
    words. Returns ``lang`` (null: ``und``), ``phrase`` (joined by spaces) and ``f``; the empty
    phrase carries the number of all words of the language. Null texts count as empty.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    table = _survivors(rows, threshold)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    n_parts, width = table.shape[0], table.shape[1] * 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held(__name__)
        bits = shared.value
        for lang, text in _chunks(batches):
            n_words = 0
            for words, parts, counts in _phrase_counts(text):
                if len(parts) == 1:
                    n_words += int(counts.sum())
                hashes = _hashes(lang, words, parts)
                place = hashes.astype(np.uint32) % np.uint32(width)
                part = ((hashes >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int64)
                kept = np.flatnonzero(bits[part, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
                phrases = pa.array(map(b" ".join, zip(*words[parts[:, kept]], strict=True)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kept), pa.string()), phrases, pa.array(counts[kept], pa.int64())], ["lang", "phrase", "f"])
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([n_words], pa.int64())], ["lang", "phrase", "f"])
        give_back_memory()

    counted = rows.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.where((F.col("f") >= threshold) | (F.col("phrase") == ""))


def _part(name: str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ").alias(name)


def collocations(docs: DataFrame, threshold: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The strongest phrases of 2 to 3 words in each language.

    A phrase seen ``a`` times is cut in two parts seen ``l`` and ``r`` times, which gives the score
    ``floor(1000000 * a * a / (l * r))``; its lowest-scoring cut counts, ties go to the shortest
    first part. Phrases inside a longer frequent one with at least ``covered`` percent of their
    count are dropped. Returns the first ``top`` of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Texts without words and
    empty tables give no rows.
    """
    counts = staged(phrase_counts(docs, threshold), "phrase-counts")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("first", 1, F.col("k")), _part("rest", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("words") == MAX_WORDS)
    inner = longer.select("lang", "a", F.explode(F.array(_part("phrase", 1, 2), _part("phrase", 2, 2))).alias("phrase"))
    widest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = scored.join(widest, ["lang", "phrase"], "left").where(F.expr(f"longest IS NULL OR 100 * longest < {covered} * a"))

    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    ranked = free.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"))
    best = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
