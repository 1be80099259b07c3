"""Near-duplicates by SimHash fingerprints that differ in at most two bits.

Each 64-bit fingerprint is embedded as 32 counts: the set bits of each two-bit segment. The
Manhattan distance of two embeddings never exceeds the fingerprints' bit distance, so
fingerprints within two bits share a grid cell once each is entered in its own cell and in all
cells one step away. Only fingerprints that share a cell are checked exactly: two words are
within two bits of each other just when some word lies within one bit of both. Grouping by that
word links a whole cluster with one link per fingerprint, where pairs would grow with the
square of the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.components import connected_components
from cirrus.llm.texts import ROW_KEY, row_key, staged, text_function

LOW_BITS = 0x5555555555555555


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of the ``words``-word shingles of a text, as a signed 64-bit integer.

    A-Z are lowered and words end at ASCII white space. Repeated shingles count each time; a
    shorter text is one shingle, and a text without words gives zero. A bit is set when it is
    set in more than half of the shingles' XXH64 values (seed 42).
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(65_536, len(hashes), 65_536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, words: int = 3) -> Column:
    return text_function("long", lambda texts: pd.Series([fingerprint(t, words) for t in texts], dtype="int64"))(text)


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint), ``component_id``
    (the smallest id of the group, null if all its ids are null), ``kept`` (true for one row of
    each group and its exact repeats) and the row key. Texts without words share one group.
    """
    prints = staged(docs.select("doc_id", fingerprints("text", words).alias("fingerprint"), row_key().alias(ROW_KEY)), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "fingerprint", ROW_KEY)
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct.select("fingerprint")))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(groups, "root").select("fingerprint", "least")
    kept = F.col(ROW_KEY) == F.col(f"least.{ROW_KEY}")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("least.doc_id").alias("component_id"), kept.alias("kept"), ROW_KEY)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints within two bits."""
    cells = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    members = cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()
    flips = F.array(*[F.lit(m) for m in (0, *_signed(1 << i for i in range(64)))])
    points = members.select("fingerprint", F.explode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("point"))
    # At most 65 fingerprints lie within one bit of a point, so these windows stay small.
    least = F.min("fingerprint").over(Window.partitionBy("point"))
    return points.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b")


def _signed(words) -> list[int]:
    return [w - (1 << 64) if w >> 63 else w for w in words]


def _cells(word: Column) -> Column:
    """The segment counts, packed in two bits each, and all counts one step away."""
    high = F.shiftrightunsigned(word, 1)
    both, one = high.bitwiseAND(word).bitwiseAND(F.lit(LOW_BITS)), high.bitwiseXOR(word).bitwiseAND(F.lit(LOW_BITS))
    counts = F.shiftleft(both, 1).bitwiseOR(one)
    # Within a segment, 0 <-> 1 flips the low bit and 1 <-> 2 flips both; 3 is no count.
    steps = F.array(*[F.lit(m) for m in (0, *_signed(m << 2 * i for i in range(32) for m in (1, 3)))])
    moved = F.transform(steps, lambda m: counts.bitwiseXOR(m))
    return F.filter(moved, lambda c: F.shiftrightunsigned(c, 1).bitwiseAND(c).bitwiseAND(F.lit(LOW_BITS)) == 0)
