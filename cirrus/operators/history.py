"""Configuration findings followed through the inventory snapshots, and the changes behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import CHANGE_ACTIONS
from cirrus.functions.time import epoch_seconds
from cirrus.operators.rules import resource_findings

EPISODE_KEY = ["resource_type", "resource_id", "rule", "opened_at"]


def snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Each source's snapshots numbered in time order, with the one before and the one after.

    There is one row per snapshot, so the window over a source stays small.
    """
    in_order = Window.partitionBy("resource_type").orderBy("snapshot_at")
    return snapshots.where("snapshot_at is not null").select("resource_type", "snapshot_at").distinct().select(
        "*",
        F.row_number().over(in_order).alias("number"),
        F.lag("snapshot_at").over(in_order).alias("previous_at"),
        F.lead("snapshot_at").over(in_order).alias("next_at"),
    )


def finding_episodes(snapshots: DataFrame) -> DataFrame:
    """Longest runs of successive snapshots in which one rule flags one resource.

    ``snapshots`` holds the normalized rows of every snapshot. ``previous_at`` is the snapshot
    before ``opened_at`` and ``closed_at`` the one after ``last_seen``, null where there is none.
    """
    flagged = resource_findings(snapshots, keep=["snapshot_at"]).drop("reason").distinct()
    numbered = flagged.join(snapshot_times(snapshots), ["resource_type", "snapshot_at"])
    # Within a run, the snapshot's number and the finding's own count grow alike.
    own = Window.partitionBy("resource_type", "resource_id", "rule").orderBy("number")
    runs = numbered.withColumn("run", F.col("number") - F.row_number().over(own))
    return runs.groupBy("resource_type", "resource_id", "rule", "severity", "run").agg(
        F.min("snapshot_at").alias("opened_at"),
        F.max("snapshot_at").alias("last_seen"),
        F.min_by("previous_at", "number").alias("previous_at"),
        F.max_by("next_at", "number").alias("closed_at"),
    ).drop("run")


def finding_history(snapshots: DataFrame) -> DataFrame:
    """Every episode with its ``state``: 'open', 'fixed', or 'removed' with its resource."""
    present = snapshots.select("resource_type", "resource_id", F.col("snapshot_at").alias("closed_at")).distinct()
    episodes = finding_episodes(snapshots).join(
        present.withColumn("present", F.lit(True)), ["resource_type", "resource_id", "closed_at"], "left"
    )
    state = F.when(F.col("closed_at").isNull(), "open").when(F.col("present"), "fixed").otherwise("removed")
    return episodes.select(*EPISODE_KEY, "severity", "last_seen", "closed_at", state.alias("state"))


def with_activity_names(resources: DataFrame, roles: DataFrame, on: Sequence[str] = ("resource_id",)) -> DataFrame:
    """Adds ``name``, by which activity records refer to a resource: its id and, for roles, also
    the role's name. ``roles`` has the columns ``on`` and ``name``."""
    by_name = resources.where("resource_type = 'IAM'").join(roles.distinct(), list(on))
    return resources.withColumn("name", F.col("resource_id")).unionByName(by_name).where("name <> 'unknown'").distinct()


def finding_causes(
    episodes: DataFrame, logs: DataFrame, roles: DataFrame, actions: Sequence[str] = CHANGE_ACTIONS
) -> DataFrame:
    """Who changed a resource between the last snapshot without a finding and the first with it.

    One row per episode that opened after its source's first snapshot, also without changes.
    ``roles`` is the role inventory; activity times are taken as UTC.
    """
    appeared = episodes.where("previous_at is not null").select(*EPISODE_KEY, "previous_at")
    role_names = roles.select(
        F.col("RoleId").alias("resource_id"), F.col("snapshot_at").alias("opened_at"), F.col("RoleName").alias("name")
    )
    named = with_activity_names(appeared, role_names, ["resource_id", "opened_at"])
    changed = (F.col("status") == "success") & F.col("action").isin(list(actions))
    changes = (
        logs.where(changed & F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("resource_id").alias("name"), "user", "timestamp")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    at = epoch_seconds(F.col("timestamp")) * F.lit(1_000_000)
    between = (at > F.unix_micros("previous_at")) & (at <= F.unix_micros("opened_at"))
    found = changes.join(named, "name").where(between).groupBy(*EPISODE_KEY).agg(
        F.sum("changes").alias("changes"),
        F.array_sort(F.collect_set("user")).alias("users"),
        F.max("timestamp").alias("last_change"),
    )
    return appeared.join(found, EPISODE_KEY, "left").select(
        *EPISODE_KEY,
        F.coalesce("changes", F.lit(0)).alias("changes"),
        F.coalesce("users", F.array().cast("array<string>")).alias("users"),
        "last_change",
    )
