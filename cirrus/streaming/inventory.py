"""Configuration rules applied to each inventory snapshot as it lands.

Stateless: every row is normalized and checked on its own, and findings are appended
to a parquet table through the file sink, whose commit log makes a restarted job skip
snapshots it already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators import inventory as inv
from cirrus.operators.rules import resource_findings


def snapshot_findings(buckets: DataFrame, instances: DataFrame, roles: DataFrame) -> DataFrame:
    """Findings of the five configuration rules per inventory row, with snapshot_at."""
    rows = inv.normalize_snapshots(buckets, instances, roles)
    return resource_findings(rows, keep=["snapshot_at"])


def start_snapshot_rules(
    buckets: DataFrame,
    instances: DataFrame,
    roles: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        snapshot_findings(buckets, instances, roles)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
