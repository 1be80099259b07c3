"""Access to the landed tables and to the shared work folder.

Tables are parquet datasets named after their content (``trail_events``,
``bucket_inventory``, ``instance_inventory``, ``role_inventory``, ``report_findings``,
``rule_guidance``) inside one data folder given by the caller.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TRAIL_EVENTS = "trail_events"
BUCKET_INVENTORY = "bucket_inventory"
INSTANCE_INVENTORY = "instance_inventory"
ROLE_INVENTORY = "role_inventory"
REPORT_FINDINGS = "report_findings"
RULE_GUIDANCE = "rule_guidance"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one landed table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def inventories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, data_dir, BUCKET_INVENTORY),
        load(spark, data_dir, INSTANCE_INVENTORY),
        load(spark, data_dir, ROLE_INVENTORY),
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, single-machine runs) a private
    folder is created and registered; on a cluster the setting must be given.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cirrus-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a result that several steps read to the shared work folder, and reads it back.

    Each step then reads only the columns it needs, and a lost executor costs a re-read.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run's output."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex}")
