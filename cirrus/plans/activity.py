"""Jobs over raw activity records (``trail_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import activity as act
from cirrus.operators import profiles
from cirrus.plans.inventory import current_resources
from cirrus.operators.rules import resource_findings
from cirrus.sources.tables import TRAIL_EVENTS, fresh_path, load


def trail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TRAIL_EVENTS)


def access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized ``access_logs`` table derived from the raw records."""
    return act.normalize_activity(trail_events(spark, data_dir))


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.nested_fields(trail_events(spark, data_dir))


def activity_actor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that name both a user and an address, with all their columns."""
    return act.actor_filter(trail_events(spark, data_dir))


def activity_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.with_event_time(trail_events(spark, data_dir)).select("eventID", "record_index", "log_file", "ts")


def activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return trail_events(spark, data_dir).select("eventID", "log_file", "record_index", act.event_status().alias("status"))


def activity_resource_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return trail_events(spark, data_dir).select(
        "eventID", "log_file", "record_index", act.event_resource_id().alias("resource_id")
    )


def normalize_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_logs(spark, data_dir)


def dedupe_redelivered_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes one record per event id (earliest delivery) as a parquet table and
    returns the stored keys with their copy counts."""
    output = output or fresh_path(spark, "deduplicated_events")
    act.deduplicate_events(trail_events(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output).select("eventID", "log_file", "record_index", "delivered_at", "copies")


def activity_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.activity_profile(access_logs(spark, data_dir))


def activity_on_flagged_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = resource_findings(current_resources(spark, data_dir))
    return profiles.activity_on_flagged(access_logs(spark, data_dir), flagged)


def user_daily_baseline(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return profiles.daily_baseline(access_logs(spark, data_dir), days)


def approx_distinct_ips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_ips(access_logs(spark, data_dir))


def activity_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes the dropped records, each with its reason, to their own table and reads it back."""
    output = output or fresh_path(spark, "activity_quarantine")
    act.quarantine(trail_events(spark, data_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def activity_skipped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.skipped_count(trail_events(spark, data_dir))
