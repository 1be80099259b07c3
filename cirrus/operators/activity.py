"""Normalization of raw activity records into the ``access_logs`` table.

Every operator here is a narrow projection or filter: no shuffle, one pass over the raw
records, and only the raw fields named below are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cirrus.functions.nested import first_element_field, nested_field, non_empty
from cirrus.functions.text import strip_blank
from cirrus.functions.time import parse_event_time
from cirrus.schemas import ACCESS_LOG_COLUMNS

RAW_USER = "userIdentity.userName"
RAW_IP = "sourceIPAddress"

MISSING_USER = "missing_user"
MISSING_IP = "missing_ip"


def has_actor() -> Column:
    """True when the record names a user and a source address (tested before trimming)."""
    return non_empty(F.col(RAW_USER)) & non_empty(F.col(RAW_IP))


def drop_reason() -> Column:
    """Why normalization drops a record, or null when it is kept."""
    return F.when(~non_empty(F.col(RAW_USER)), F.lit(MISSING_USER)).when(
        ~non_empty(F.col(RAW_IP)), F.lit(MISSING_IP)
    )


def event_status() -> Column:
    """'fail' when an error code is present or a sign-in reports failure in any case."""
    failed = non_empty(F.col("errorCode")) | F.coalesce(
        F.lower(F.col("responseElements.ConsoleLogin")) == "failure", F.lit(False)
    )
    return F.when(failed, F.lit("fail")).otherwise(F.lit("success"))


def event_resource_id() -> Column:
    """First non-empty target among the request parameters, else 'unknown'."""
    candidates = [
        F.col("requestParameters.bucketName"),
        F.col("requestParameters.instanceId"),
        F.col("requestParameters.roleName"),
        F.col("requestParameters.userName"),
        first_element_field("requestParameters.instancesSet.items", "instanceId"),
    ]
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in candidates], F.lit("unknown"))


def nested_fields(records: DataFrame) -> DataFrame:
    """Three nested projections with 'unknown' for any missing step."""
    return records.select(
        "eventID",
        nested_field(RAW_USER, "unknown").alias("user_name"),
        nested_field("responseElements.ConsoleLogin", "unknown").alias("console_result"),
        F.coalesce(
            first_element_field("requestParameters.instancesSet.items", "instanceId"), F.lit("unknown")
        ).alias("first_item_id"),
    )


def actor_filter(records: DataFrame) -> DataFrame:
    """Records that name both a user and a source address; all columns kept."""
    return records.filter(has_actor())


def with_event_time(records: DataFrame) -> DataFrame:
    return records.withColumn("ts", parse_event_time(F.col("eventTime")))


def normalized_columns() -> list[Column]:
    """The six ``access_logs`` columns as expressions over one raw record."""
    return [
        parse_event_time(F.col("eventTime")).alias("timestamp"),
        F.lower(strip_blank(F.col(RAW_USER))).alias("user"),
        strip_blank(F.col(RAW_IP)).alias("ip_address"),
        F.coalesce(F.col("eventName"), F.lit("unknown")).alias("action"),
        event_resource_id().alias("resource_id"),
        event_status().alias("status"),
    ]


def normalize_activity(records: DataFrame) -> DataFrame:
    """Builds ``access_logs``: one row per record that names a user and an address.

    Duplicates and redelivered records are kept, as the rules count every row.
    """
    return records.filter(has_actor()).select(*normalized_columns())


def quarantine(records: DataFrame) -> DataFrame:
    """Records that normalization drops, each with the reason."""
    reason = drop_reason()
    return records.filter(reason.isNotNull()).select("eventID", "log_file", "record_index", reason.alias("reason"))


def skipped_count(records: DataFrame) -> DataFrame:
    """One row: records dropped and kept by normalization, as one aggregation pass."""
    keep = has_actor()
    return records.agg(
        F.count_if(~keep).alias("skipped"),
        F.count_if(keep).alias("kept"),
    )


def deduplicate_events(records: DataFrame) -> DataFrame:
    """One row per eventID: the earliest delivery, ties by log file and record index.

    ``copies`` counts the rows that shared the id. Event ids are near-unique, so the
    window partitions are tiny and spread evenly by hash.
    """
    by_id = Window.partitionBy("eventID")
    first = by_id.orderBy("delivered_at", "log_file", "record_index")
    return (
        records.withColumn("copies", F.count(F.lit(1)).over(by_id))
        .withColumn("_rank", F.row_number().over(first))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def activity_profile(logs: DataFrame) -> DataFrame:
    """One row describing normalized activity; zeros and null times on empty input."""
    return logs.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("ip_address").alias("ips"),
        F.count_distinct("action").alias("actions"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.count_if(F.col("timestamp").isNull()).alias("null_times"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def with_event_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("event_date", F.to_date("timestamp"))


__all__ = [
    "ACCESS_LOG_COLUMNS",
    "activity_profile",
    "actor_filter",
    "deduplicate_events",
    "drop_reason",
    "event_resource_id",
    "event_status",
    "has_actor",
    "nested_fields",
    "normalize_activity",
    "normalized_columns",
    "quarantine",
    "skipped_count",
    "with_event_date",
    "with_event_time",
]
