"""Streaming sources over landing folders where delivered files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.schemas import ACTIVITY_RECORD_DDL

RAW_ACTIVITY_STREAM_DDL = ACTIVITY_RECORD_DDL + ", log_file STRING, record_index INT, delivered_at TIMESTAMP"

# Files are read whatever their date: by default a stream skips those a week older than the newest.
MAX_FILE_AGE = "36500d"


def raw_activity_stream(
    spark: SparkSession, landing_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw activity records as they land; ``fmt`` is 'parquet' or 'json' (one record per line)."""
    reader = spark.readStream.schema(RAW_ACTIVITY_STREAM_DDL).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.format(fmt).load(landing_dir)


def inventory_stream(
    spark: SparkSession, landing_dir: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Inventory rows as snapshot files land, with ``snapshot_at``."""
    reader = spark.readStream.schema(ddl + ", snapshot_at TIMESTAMP").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)
