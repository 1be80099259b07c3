"""Session settings the audit jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Event times are zone-less; report and snapshot times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed join partitions,
    # and turn shuffle joins into broadcasts when a side proves small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Latest-snapshot lookups can be answered from parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def audit_session(app_name: str = "cirrus", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, plus any settings given.

    Set ``spark.checkpoint.dir`` to a folder every executor can reach; jobs that store
    intermediate tables or checkpoints write there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
