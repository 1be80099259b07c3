"""Jobs over inventory snapshots (bucket, instance and role tables)."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import history
from cirrus.operators import inventory as inv
from cirrus.sources.tables import BUCKET_INVENTORY, INSTANCE_INVENTORY, ROLE_INVENTORY, fresh_path, inventories, load

VERSIONS_DDL = "version BIGINT, folder STRING"


def current_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``resources`` table: latest snapshot of each inventory source."""
    return inv.normalize_resources(*inventories(spark, data_dir))


def normalize_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.normalize_buckets(load(spark, data_dir, BUCKET_INVENTORY))


def instance_lowest_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, INSTANCE_INVENTORY).select(
        "InstanceId", "snapshot_at", inv.instance_lowest_port().alias("port_open")
    )


def instance_profile_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, INSTANCE_INVENTORY).select(
        "InstanceId", "snapshot_at", inv.instance_profile_role().alias("iam_role")
    )


def normalize_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.normalize_instances(load(spark, data_dir, INSTANCE_INVENTORY))


def classify_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ROLE_INVENTORY).select(
        "RoleId", "snapshot_at", inv.classify_policies(F.col("AttachedPolicies")).alias("class")
    )


def normalize_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.normalize_roles(load(spark, data_dir, ROLE_INVENTORY))


def normalize_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_resources(spark, data_dir)


def resource_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.resource_counts_by_type(current_resources(spark, data_dir))


def port_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.port_exposure(load(spark, data_dir, INSTANCE_INVENTORY))


def exposure_by_cidr(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.exposure_by_cidr(load(spark, data_dir, INSTANCE_INVENTORY))


def finding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each configuration finding opened, and how it ended."""
    return history.finding_history(inv.normalize_snapshots(*inventories(spark, data_dir)))


def upsert_resources(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges all inventory snapshots into the stored resource table, in one aggregation.

    Every merge writes a new folder under ``table`` and, once that is complete, adds it to the list
    of versions in ``table/versions``. Readers take the newest one listed, so a merge that failed
    at any point leaves the table as it was. Snapshots merged before change nothing.
    """
    table = table or fresh_path(spark, "resource_table")
    snapshots = inv.normalize_snapshots(*inventories(spark, data_dir))
    layout = inv.upsert_snapshot(None, snapshots).schema
    newest = _newest_version(spark, table)
    current = spark.read.schema(layout).parquet(f"{table}/{newest['folder']}") if newest else None
    folder = f"state-{uuid.uuid4().hex}"
    inv.upsert_snapshot(current, snapshots).write.parquet(f"{table}/{folder}")
    listed = spark.createDataFrame([((newest["version"] if newest else 0) + 1, folder)], VERSIONS_DDL)
    listed.coalesce(1).write.mode("append").json(f"{table}/versions")
    return spark.read.schema(layout).parquet(f"{table}/{folder}")


def _newest_version(spark: SparkSession, table: str) -> Row | None:
    try:
        return spark.read.schema(VERSIONS_DDL).json(f"{table}/versions").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
