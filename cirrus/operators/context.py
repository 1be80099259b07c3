"""Activity joined with the settings that the resource had at that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.time import epoch_seconds
from cirrus.operators.history import with_activity_names
from cirrus.operators.rules import resource_rule_specs
from cirrus.schemas import ACCESS_LOG_COLUMNS

DAY_MICROS = 86_400_000_000


def rules_met() -> Column:
    """Sorted names of the configuration rules that flag a resource row."""
    names = [F.when(rule.predicate, F.lit(rule.name)) for rule in resource_rule_specs()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))


def resource_versions(snapshots: DataFrame, roles: DataFrame) -> DataFrame:
    """What each name of a resource stood for in each snapshot: ``name``, ``day`` and ``version``.

    Where several resources share a name, the least type and then the least id counts. Versions
    compare by time.
    """
    role_names = roles.select(F.col("RoleId").alias("resource_id"), "snapshot_at", F.col("RoleName").alias("name"))
    named = with_activity_names(snapshots, role_names, ["resource_id", "snapshot_at"]).where("snapshot_at is not null")
    settings = F.struct(
        "resource_type", F.col("resource_id").alias("inventory_id"), "public_access", "iam_role", "encryption", rules_met().alias("rules")
    )
    at = F.unix_micros("snapshot_at")
    return named.groupBy("name", "snapshot_at").agg(F.min(settings).alias("settings")).select(
        "name", F.floor(at / DAY_MICROS).alias("day"), F.struct(at.alias("at"), F.col("snapshot_at").alias("known_at"), "settings.*").alias("version")
    )


def activity_in_context(logs: DataFrame, snapshots: DataFrame, roles: DataFrame) -> DataFrame:
    """Every activity row with the latest inventory row of its resource at or before it.

    ``snapshots`` holds the normalized rows of every snapshot, ``roles`` the role inventory; activity
    times are taken as UTC. Rows without a match keep nulls and no rules.

    Versions are gathered by name and day, with the last one of earlier days. Activity then joins on
    both, one row to one, so a busy resource is spread over its days and never meets its whole history.
    """
    sec = epoch_seconds(F.col("timestamp"))
    asked = logs.select(
        *ACCESS_LOG_COLUMNS,
        F.when(F.col("resource_id") != "unknown", F.col("resource_id")).alias("name"),
        F.floor(sec * 1_000_000 / DAY_MICROS).alias("day"),
    )
    by_day = resource_versions(snapshots, roles).groupBy("name", "day").agg(F.collect_list("version").alias("versions"))
    days = asked.select("name", "day").where("name is not null and day is not null").distinct()
    before = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(by_day, ["name", "day"], "full").select(
        "name",
        "day",
        F.coalesce("versions", F.array()).alias("versions"),
        F.last(F.array_max("versions"), ignorenulls=True).over(before).alias("earlier"),
    )
    candidates = known.select("name", "day", F.array_compact(F.array_append("versions", F.col("earlier"))).alias("versions"))
    latest = F.array_max(F.filter("versions", lambda v: v.at <= sec * 1_000_000))
    found = asked.join(candidates, ["name", "day"], "left").select(*ACCESS_LOG_COLUMNS, latest.alias("found"))
    return found.select(
        *ACCESS_LOG_COLUMNS,
        *[F.col(f"found.{c}").alias(c) for c in ("resource_type", "inventory_id", "known_at", "public_access", "iam_role", "encryption")],
        F.coalesce("found.rules", F.array().cast("array<string>")).alias("rules"),
    )
