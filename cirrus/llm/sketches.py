"""Document fingerprints: the k smallest hashes of a text's word shingles.

A sketch estimates how much two texts share, how far one contains the other and how many
distinct shingles a text has. The sketch of several parts together is the k smallest hashes of
their sketches. Texts with fewer than k distinct shingles are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5


def sketch(text: str, size: int = SIZE, words: int = WORDS) -> np.ndarray:
    """The ``size`` smallest distinct shingle hashes, ascending; empty for a text without words.

    A-Z are lowered, words end at ASCII white space, and a shorter text is one shingle.
    """
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in map(b" ".join, shingles)], dtype=np.uint64)
    return np.unique(hashes)[:size]


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of all parts together."""
    return np.unique(np.concatenate(sketches))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all shingles of both; 1 for two empty texts."""
    both = merge(a, b, size=size)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles, exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    near = resemblance(a, b, size)
    return min(1.0, near / (1 + near) * (distinct_shingles(a, size) + distinct_shingles(b, size)) / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    """The sketch as hexadecimal digits, 16 for each hash."""
    return a.astype(">u8").tobytes().hex()


def from_text(digits: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(digits), dtype=">u8").astype(np.uint64)


def merge_sketches(sketched: DataFrame, key: str, fingerprint: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One sketch for each value of ``key``, with its estimated number of distinct shingles.

    Every task first merges what it holds, so a key with most of the rows still arrives as one
    row per task.
    """
    schema = sketched.select(F.col(key), F.col(fingerprint).alias("fingerprint")).schema

    def partly(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict = {}
        for frame in frames:
            for value, digits in zip(frame.iloc[:, 0], frame.iloc[:, 1], strict=True):
                value = None if pd.isna(value) else value
                merged[value] = merge(merged.get(value, np.empty(0, np.uint64)), from_text(digits or ""), size=size)
        yield pd.DataFrame({key: pd.Series(list(merged), dtype=object), "fingerprint": [to_text(m) for m in merged.values()]})

    @F.pandas_udf("struct<fingerprint: string, n_shingles: double>")
    def counted(lists: pd.Series) -> pd.DataFrame:
        whole = [merge(*map(from_text, parts), size=size) for parts in lists]
        return pd.DataFrame({"fingerprint": [to_text(w) for w in whole], "n_shingles": [distinct_shingles(w, size) for w in whole]})

    parts = sketched.select(key, fingerprint).mapInPandas(partly, schema)
    return parts.groupBy(key).agg(F.collect_list("fingerprint").alias("_parts")).select(key, counted("_parts").alias("_m")).select(key, "_m.*")


def compare_edited(docs: DataFrame, chunks: int | None = None, size: int = SIZE) -> DataFrame:
    """Fingerprints every text beside an edited one and beside the next document.

    The edited text has its second half replaced by as many characters (or all) from the start
    of the next document in order of id; after the last comes the first. Returns ``doc_id``,
    ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, one row per document. Repeated ids follow each other by text; null ids come
    last. A single document is its own next one.

    Ids are cut into ``chunks`` of about equal numbers of rows. Texts are shuffled once, to their
    chunk in order, and each chunk also gets the first document of the one after it.
    """
    chunks = chunks or max(8, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = docs.select(F.percentile_approx("doc_id", [i / chunks for i in range(1, chunks)], 10 * chunks)).first()[0]
    cuts = np.unique(np.array(found or [], dtype=np.int64))

    @F.pandas_udf("long")
    def chunk_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        places = np.searchsorted(cuts, ids.fillna(0).astype("int64"), side="right")
        return pd.Series(np.where(known, places, len(cuts) + 1))

    firsts = sorted(tuple(r) for r in docs.select("doc_id").groupBy(chunk_of("doc_id").alias("c")).agg(F.min("doc_id")).collect())
    # The first document of each chunk also closes the chunk before it, the very first closes the last.
    closes = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<long>")
    def places_of(ids: pd.Series, own: pd.Series) -> pd.Series:
        known = [None if pd.isna(i) else int(i) for i in ids]
        return pd.Series([[2 * c, 2 * closes[i] + 1] if i in closes else [2 * c] for i, c in zip(known, own, strict=True)], dtype=object)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places_of("doc_id", chunk_of("doc_id"))).alias("place"))
    ordered = rows.repartition(chunks, F.shiftright("place", 1)).sortWithinPartitions("place", "doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row = None
        for batch in batches:
            done = []
            for doc_id, text, place in zip(*(batch.column(i) for i in range(3)), strict=True):
                place, text = place.as_py(), text.as_py()
                if open_row is None and place & 1:
                    continue
                own = sketch(text, size)
                if open_row is not None:
                    before_id, before, marks = open_row
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    changed = sketch(edited, size)
                    done.append((before_id, len(before), edited, to_text(marks), to_text(changed), resemblance(marks, changed, size), resemblance(marks, own, size)))
                open_row = None if place & 1 else (doc_id.as_py(), text, own)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    return ordered.mapInArrow(compare, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
