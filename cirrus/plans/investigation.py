"""Jobs that relate users' activity to findings and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import behaviour, context, credentials, history, investigation, networks, role_access, rules, summaries
from cirrus.operators.activity import deduplicate_events, normalize_activity
from cirrus.operators.inventory import latest_snapshot, normalize_snapshots
from cirrus.plans.activity import access_logs, trail_events
from cirrus.plans.detection import rule_input_logs
from cirrus.plans.inventory import current_resources
from cirrus.sources.tables import BUCKET_INVENTORY, INSTANCE_INVENTORY, ROLE_INVENTORY, fresh_path, inventories, load, stored


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigation.activity_sessions(access_logs(spark, data_dir))


def user_resource_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    findings = rules.resource_findings(current_resources(spark, data_dir))
    return investigation.user_resource_risk(
        access_logs(spark, data_dir), findings, latest_snapshot(load(spark, data_dir, ROLE_INVENTORY))
    )


def finding_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who changed each resource just before a configuration rule began to flag it."""
    episodes = history.finding_episodes(normalize_snapshots(*inventories(spark, data_dir)))
    return history.finding_causes(episodes, access_logs(spark, data_dir), load(spark, data_dir, ROLE_INVENTORY))


def attack_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """From attacked users over administrator roles to the exposed buckets of the account."""
    inputs = rule_input_logs(spark, data_dir)
    flagged = rules.brute_force(inputs).select("resource_id", "rule").unionByName(
        rules.suspicious_ip(inputs).select("resource_id", "rule")
    )
    return investigation.attack_paths(
        access_logs(spark, data_dir),
        flagged.select(F.regexp_replace("resource_id", "^user:", "").alias("user"), "rule"),
        rules.resource_findings(current_resources(spark, data_dir)),
        latest_snapshot(load(spark, data_dir, BUCKET_INVENTORY)),
        latest_snapshot(load(spark, data_dir, ROLE_INVENTORY)),
    )


def compromised_signins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins that succeeded after an attack on the account; redelivered records count once."""
    return investigation.compromised_signins(normalize_activity(deduplicate_events(trail_events(spark, data_dir))))


def attack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins followed within a day by a policy change and then by data access."""
    return behaviour.attack_sequences(access_logs(spark, data_dir))


def unusual_action_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions scored by how unlikely the order of their actions is; redelivered records count once."""
    logs = normalize_activity(deduplicate_events(trail_events(spark, data_dir)))
    known = stored(logs.where("user is not null and timestamp is not null").select("user", "timestamp", "action"), "known-activity")
    n_actions = known.select(F.count_distinct("action")).first()[0]
    return behaviour.unusual_action_order(stored(behaviour.action_steps(known), "action-steps"), n_actions)


def frequent_action_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders of actions that many sessions share; a redelivered record adds nothing to them."""
    return behaviour.frequent_action_sequences(access_logs(spark, data_dir))


def activity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each user's daily activity changed most clearly for good."""
    return behaviour.activity_shifts(access_logs(spark, data_dir))


def source_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest network that current security groups name for each source address."""
    return networks.source_networks(access_logs(spark, data_dir), latest_snapshot(load(spark, data_dir, INSTANCE_INVENTORY)))


def role_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current role with the policies that make it an administrator, its users and its last use."""
    uses = stored(role_access.role_uses(access_logs(spark, data_dir)), "role-uses")
    return role_access.role_access_review(latest_snapshot(load(spark, data_dir, ROLE_INVENTORY)), uses)


def credential_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts compromised by a sign-in or by credentials handed on; redelivered records count once."""
    logs = normalize_activity(deduplicate_events(trail_events(spark, data_dir)))
    known = stored(logs.where("user is not null and timestamp is not null"), "known-activity")
    return credentials.credential_spread(known, investigation.compromised_signins(known))


def activity_in_context(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes all activity with the settings its resources had at that time, to a new folder, and reads it back."""
    output = output or fresh_path(spark, "activity-in-context")
    snapshots = normalize_snapshots(*inventories(spark, data_dir))
    context.activity_in_context(access_logs(spark, data_dir), snapshots, load(spark, data_dir, ROLE_INVENTORY)).write.parquet(output)
    return spark.read.parquet(output)


def top_sources(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The busiest source addresses, from one stored sketch a day.

    Sketches go to the new folder ``output``; ``summaries.top_sources`` answers for any of its days.
    """
    output = output or fresh_path(spark, "source-sketches")
    summaries.source_sketches(access_logs(spark, data_dir)).write.parquet(output)
    return summaries.top_sources(spark.read.parquet(output))


def call_gap_quantiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How regularly each user calls, from one stored sketch for each user and day.

    Sketches go to the new folder ``output``, in order of date within each file.
    """
    output = output or fresh_path(spark, "call-gap-sketches")
    summaries.call_gap_sketches(access_logs(spark, data_dir)).sortWithinPartitions("date").write.parquet(output)
    return summaries.call_gap_quantiles(spark.read.parquet(output))
