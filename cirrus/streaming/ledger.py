"""A lasting account of the log files that a stream has read.

Each micro-batch appends its counts per log file. A batch that is repeated after a stop appends
them again under a later attempt, and only the last attempt of a batch counts: no record is lost or
counted twice. The distinct record numbers are kept too, at most 10,000 in a row, so that copies show
even where they arrive in different batches. A ledger belongs to one checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.time import parse_event_time
from cirrus.operators.activity import has_actor

LEDGER_DDL = (
    "log_file STRING, bucket BIGINT, delivered_at TIMESTAMP, records BIGINT, skipped BIGINT, undated BIGINT, "
    "seen ARRAY<INT>, batch BIGINT, attempt BIGINT"
)
NUMBERS_IN_ROW = 10_000


def start_ledger(records: DataFrame, ledger_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Counts the raw records of a stream per log file and appends them to ``ledger_dir``."""
    keep = has_actor()
    judged = records.select(
        "log_file",
        "record_index",
        "delivered_at",
        (~keep).alias("skipped"),
        (keep & parse_event_time(F.col("eventTime")).isNull()).alias("undated"),
    )

    def append(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("log_file", F.floor(F.col("record_index") / NUMBERS_IN_ROW).alias("bucket")).agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count(F.lit(1)).alias("records"),
            F.count_if("skipped").alias("skipped"),
            F.count_if("undated").alias("undated"),
            F.collect_set("record_index").alias("seen"),
        )
        stamped = counts.withColumns({"batch": F.lit(number).cast("long"), "attempt": F.lit(time.time_ns())})
        stamped.write.mode("append").parquet(ledger_dir)

    writer = judged.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _entries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The counts of each batch's last attempt."""
    entries = spark.read.schema(LEDGER_DDL).parquet(ledger_dir)
    last = entries.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return entries.join(last, ["batch", "attempt"])


def read_file_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per log file: first delivery, records, copies among them, skipped and undated ones."""
    counted = ("records", "skipped", "undated")
    parts = _entries(spark, ledger_dir).groupBy("log_file", "bucket").agg(
        F.min("delivered_at").alias("delivered_at"),
        *[F.sum(c).alias(c) for c in counted],
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("distinct"),
    )
    return parts.groupBy("log_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.sum("records").alias("records"),
        (F.sum("records") - F.sum("distinct")).alias("copies"),
        F.sum("skipped").alias("skipped"),
        F.sum("undated").alias("undated"),
    )


def read_batch_counts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Records read, skipped and undated in each batch."""
    return _entries(spark, ledger_dir).groupBy("batch").agg(*[F.sum(c).alias(c) for c in ("records", "skipped", "undated")])
