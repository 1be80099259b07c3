"""Audits of single days: what each day's audit would have found with what was known then."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_THRESHOLDS, Thresholds
from cirrus.operators import rules
from cirrus.operators.inventory import normalize_snapshots
from cirrus.plans.activity import access_logs
from cirrus.schemas import FINDING_COLUMNS
from cirrus.sources import reports as report_io
from cirrus.sources.tables import fresh_path, inventories, stored

RESOURCE_TYPES = ("S3", "EC2", "IAM")


def utc_date(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def snapshots_by_date(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date and resource type the latest snapshot taken on or before it.

    An as-of join without a join: dates and snapshot times are put in one order, and each date
    takes the greatest time so far. Both tables are small, one row per date or snapshot. Types
    without a snapshot by then are left out.
    """
    taken = snapshots.select("resource_type", "snapshot_at").distinct()
    types = F.explode(F.array(*[F.lit(t) for t in RESOURCE_TYPES]))
    asked = dates.select(types.alias("resource_type"), "audit_date", F.lit(None).cast("timestamp").alias("snapshot_at"), F.lit(True).alias("asked"))
    timeline = asked.unionByName(taken.select("resource_type", utc_date("snapshot_at").alias("audit_date"), "snapshot_at", F.lit(False).alias("asked")))
    so_far = Window.partitionBy("resource_type").orderBy("audit_date")
    known = timeline.withColumn("snapshot_at", F.max("snapshot_at").over(so_far)).where("asked and snapshot_at is not null")
    return known.select("audit_date", "resource_type", "snapshot_at")


def daily_findings(snapshots: DataFrame, logs: DataFrame, dates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Findings of all eight rules for each of ``dates``, judged on that day's activity alone.

    ``snapshots`` are the normalized rows of all inventory snapshots. The configuration rules
    judge each snapshot once, however many days rely on it.
    """
    behaviour = rules.activity_findings(logs.withColumn("audit_date", F.to_date("timestamp")), thresholds, by=["audit_date"])
    flagged = rules.resource_findings(snapshots, keep=["snapshot_at"])
    configuration = flagged.join(snapshots_by_date(snapshots, dates), ["resource_type", "snapshot_at"])
    columns = ["audit_date", *FINDING_COLUMNS]
    return configuration.select(*columns).unionByName(behaviour.select(*columns))


def daily_audits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Saves one report for every day with activity, or for those of ``days``, and returns their findings.

    A day's report under ``output`` is replaced when the day is audited again; other days stay as
    they are. The raw records are read once: the rows that the behaviour rules need are stored
    first, and the days with any activity are noted on the way.
    """
    output = output or fresh_path(spark, "daily-audits")
    logs = access_logs(spark, data_dir).where("timestamp is not null")
    if days is not None:
        logs = logs.where(F.to_date("timestamp").isin(list(days)))
    seen = Observation("active days")
    observed = logs.observe(seen, F.collect_set(F.to_date("timestamp")).alias("days"))
    inputs = stored(rules.rule_inputs(observed, thresholds), "daily-rule-inputs")
    active = sorted(seen.get["days"])
    dates = spark.createDataFrame([(day,) for day in active], "audit_date date")

    found = daily_findings(normalize_snapshots(*inventories(spark, data_dir)), inputs, dates, thresholds)
    report_io.write_dated_reports(stored(found, "daily-findings"), dates, output, report_io.utc_stamp(generated_at))
    _, saved = report_io.read_dated_reports(spark, output)
    return saved.where(F.col("audit_date").isin(active)).select("audit_date", *FINDING_COLUMNS)
