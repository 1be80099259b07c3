"""Continuous normalization of activity records into the date-partitioned access-log table.

The file sink commits each micro-batch atomically in its own log, and the checkpoint
records which landed files each batch took, so a job stopped at any point and started
again neither loses nor repeats rows. Late records simply land in their own event-date
partition; nothing is dropped for lateness. Per-batch kept and skipped counts are
observed metrics of each batch (``StreamingQuery.recentProgress``); ``cirrus.streaming.ledger``
keeps lasting ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators.activity import has_actor, normalized_columns

INGEST_METRICS = "ingest_counts"


def normalized_stream(records: DataFrame) -> DataFrame:
    """Streaming access-log rows with ``event_date``; counts kept/skipped per batch."""
    observed = records.withColumn("_keep", has_actor()).observe(
        INGEST_METRICS, F.count_if("_keep").alias("kept"), F.count_if(~F.col("_keep")).alias("skipped")
    )
    logs = observed.filter("_keep").select(*normalized_columns())
    return logs.withColumn("event_date", F.to_date("timestamp"))


def start_ingest(records: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Appends normalized rows to ``table_dir`` partitioned by event_date."""
    writer = (
        normalized_stream(records)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_counts(query: StreamingQuery) -> list[dict]:
    """Kept and skipped records of each batch the query has run in this session."""
    out = []
    for progress in query.recentProgress:
        metrics = progress.get("observedMetrics", {}).get(INGEST_METRICS) if isinstance(progress, dict) else None
        if metrics is None and hasattr(progress, "observedMetrics"):
            metrics = progress.observedMetrics.get(INGEST_METRICS)
        if metrics is not None:
            out.append({"batch_id": progress["batchId"], "kept": metrics["kept"], "skipped": metrics["skipped"]})
    return out


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed access-log table (files of uncommitted batches are ignored)."""
    return spark.read.parquet(table_dir)
