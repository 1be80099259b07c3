"""End-to-end jobs: normalize raw inputs, run the full audit, and build the findings report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_THRESHOLDS, Thresholds
from cirrus.operators import activity as act
from cirrus.operators import findings as fnd
from cirrus.operators import inventory as inv
from cirrus.operators import rules
from cirrus.schemas import ACCESS_LOG_COLUMNS, FINDING_COLUMNS, RESOURCE_COLUMNS
from cirrus.sources import delimited
from cirrus.sources import reports as report_io
from cirrus.sources.tables import RULE_GUIDANCE, TRAIL_EVENTS, fresh_path, inventories, load

TABLE_COUNTS_DDL = "table_name STRING, rows_written BIGINT, records_skipped BIGINT"


def write_normalized_tables(
    spark: SparkSession,
    records: DataFrame,
    buckets: DataFrame,
    instances: DataFrame,
    roles: DataFrame,
    logs_path: str,
    resources_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Writes ``access_logs`` and ``resources`` (replacing earlier output) and reports, per
    table, the rows written and records skipped. Counts are observed during the writes,
    so the inputs are read once."""
    keep = act.has_actor()
    log_obs = Observation("access_logs")
    observed = records.withColumn("_keep", keep).observe(
        log_obs, F.count_if("_keep").alias("kept"), F.count_if(~F.col("_keep")).alias("skipped")
    )
    logs = observed.filter("_keep").select(*act.normalized_columns()).select(*ACCESS_LOG_COLUMNS)
    logs.write.mode("overwrite").format(fmt).save(logs_path)

    res_obs = Observation("resources")
    resources = inv.normalize_resources(buckets, instances, roles).select(*RESOURCE_COLUMNS)
    resources.observe(res_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(
        resources_path
    )
    lm, rm = log_obs.get, res_obs.get
    return spark.createDataFrame(
        [("access_logs", int(lm["kept"]), int(lm["skipped"])), ("resources", int(rm["rows"]), 0)],
        TABLE_COUNTS_DDL,
    )


def normalize_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw activity records and inventory snapshots to stored access_logs and resources."""
    output = output or fresh_path(spark, "normalized")
    return write_normalized_tables(
        spark,
        load(spark, data_dir, TRAIL_EVENTS),
        *inventories(spark, data_dir),
        f"{output}/access_logs",
        f"{output}/resources",
    )


def run_audit(
    spark: SparkSession,
    records: DataFrame,
    buckets: DataFrame,
    instances: DataFrame,
    roles: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    generated_at: datetime | None = None,
    single_document: bool = False,
) -> DataFrame:
    """Normalizes both raw inputs, applies the eight rules and saves one report under
    ``output``; returns the saved findings with their positions.

    The raw records are read once: the rows the behaviour rules need are stored first, and
    the three rules read that smaller table. The findings are stored once too and
    everything after reads the stored copy, so a lost executor only costs a re-read.
    """
    activity_path = f"{output}/_rule_inputs"
    rules.rule_inputs(act.normalize_activity(records), thresholds).write.mode("overwrite").parquet(activity_path)
    logs = spark.read.parquet(activity_path)
    resources = inv.normalize_resources(buckets, instances, roles)
    return save_report(spark, rules.all_findings(resources, logs, thresholds), output, generated_at, single_document)


def save_report(
    spark: SparkSession, found: DataFrame, output: str, generated_at: datetime | None = None, single_document: bool = False
) -> DataFrame:
    """Stores findings as one report under ``output`` and returns them with their positions."""
    staged = f"{output}/_findings"
    found.write.mode("overwrite").parquet(staged)
    report_io.write_reports(
        spark.read.parquet(staged),
        f"{output}/report",
        report_io.utc_stamp(generated_at),
        group_cols=[],
        single_document=single_document,
    )
    if single_document:
        # The stored findings are many files, the document is one.
        return fnd.rank_findings(spark.read.parquet(staged), []).select("position", *FINDING_COLUMNS)
    return report_io.read_written_findings(spark, f"{output}/report").select("position", *FINDING_COLUMNS)


def audit_stored_tables(
    spark: SparkSession,
    logs_path: str,
    resources_path: str,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    generated_at: datetime | None = None,
    single_document: bool = False,
) -> DataFrame:
    """Audits an access-log and a resource table that were stored as delimited text.

    The raw inputs are not needed. The text is read once: typed rows are stored under
    ``output`` for the rules. Returns the saved findings with their positions.
    """
    typed = f"{output}/_rule_inputs"
    rules.rule_inputs(delimited.read_access_logs(spark, logs_path), thresholds).write.mode("overwrite").parquet(typed)
    found = rules.all_findings(delimited.read_resources(spark, resources_path), spark.read.parquet(typed), thresholds)
    return save_report(spark, found, output, generated_at, single_document)


def audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Full audit of the landed raw tables in ``data_dir``; the report goes to ``output``."""
    output = output or fresh_path(spark, "audit")
    return run_audit(
        spark, load(spark, data_dir, TRAIL_EVENTS), *inventories(spark, data_dir), output, thresholds, generated_at
    )


def findings_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Ranked findings with rule guidance attached; the saved report (without guidance)
    goes to ``output``."""
    output = output or fresh_path(spark, "findings_report")
    saved = audit(spark, data_dir, output, thresholds, generated_at)
    return fnd.explain(saved, load(spark, data_dir, RULE_GUIDANCE))
