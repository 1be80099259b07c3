"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per
digest, anti-joined with the index by sort-merge (only the batch is shuffled), and the digests
not seen before are appended. Texts are equal when they agree after every run of spaces, tabs
and line breaks is replaced by one space.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.texts import ROW_KEY, row_key, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with white space normalized, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """Digests of all texts admitted so far, stored under ``path`` and reopened from there.

    ``buckets`` is fixed when the index is first made and then read from ``<path>-layout``, whatever
    is asked for: choose it so that one bucket of 44-byte entries sorts in an executor's memory.
    Writers must take turns.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        path = path.rstrip("/")
        self.name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()}"
        buckets = self._layout(f"{path}-layout", buckets)
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def _layout(self, path: str, buckets: int) -> int:
        """The stored number of buckets; stores the one given if there is none yet."""
        try:
            known = self.spark.read.schema("buckets INT").json(path).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            known = None
        if known:
            return known["buckets"]
        self.spark.createDataFrame([(buckets,)], "buckets INT").coalesce(1).write.mode("append").json(path)
        return buckets

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Admits the new texts of ``docs`` and says which rows stay.

        Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that stays
        for this text: the smallest id of the batch that brought it), ``group_size`` (rows of
        this batch with the text), ``kept``, ``digest`` and the row key. Exactly one row of
        each new text is kept, also among repeated ids; null ids come after all others. An
        empty table gives an empty result and leaves the index as it is.

        Give each batch a name of its own to be able to repeat it: added again under that name,
        after a later step failed, it gets the same answer. Without one, all its texts are known
        by then and none is kept.
        """
        batch = batch or uuid.uuid4().hex
        tags = staged(
            docs.select("doc_id", text_digest().alias("digest"), row_key().alias(ROW_KEY), F.monotonically_increasing_id().alias("row")),
            "digests",
        )
        order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
        groups = staged(tags.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
        fresh = groups.hint("merge").join(self.table(), "digest", "left_anti")
        fresh.select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(batch).alias("batch")).write.insertInto(self.name)
        verdicts = groups.join(self.table().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("first.row")).alias("kept_row")
        )
        kept = F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False))
        return tags.join(verdicts, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", ROW_KEY)
