"""Jobs that store normalized tables and reports and read them back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_THRESHOLDS, Thresholds
from cirrus.operators import rules
from cirrus.operators.findings import rank_findings
from cirrus.plans.activity import access_logs
from cirrus.plans.inventory import current_resources
from cirrus.plans.reports import report_findings
from cirrus.schemas import ACCESS_LOG_COLUMNS, RESOURCE_COLUMNS
from cirrus.sources import delimited
from cirrus.sources import reports as report_io
from cirrus.sources.tables import fresh_path, stored


def store_normalized_text(spark: SparkSession, data_dir: str, output: str) -> tuple[str, str]:
    """Writes ``access_logs`` and ``resources`` as delimited text under ``output``."""
    logs_path, resources_path = f"{output}/access_logs", f"{output}/resources"
    delimited.write_table(access_logs(spark, data_dir), logs_path, ACCESS_LOG_COLUMNS)
    delimited.write_table(current_resources(spark, data_dir), resources_path, RESOURCE_COLUMNS)
    return logs_path, resources_path


def write_normalized_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stores both normalized tables as text and returns their data lines as read back."""
    output = output or fresh_path(spark, "normalized_text")
    logs_path, resources_path = store_normalized_text(spark, data_dir, output)
    logs = delimited.stored_lines(spark, logs_path, ACCESS_LOG_COLUMNS).select(
        F.lit("access_logs").alias("table_name"), "row_text"
    )
    res = delimited.stored_lines(spark, resources_path, RESOURCE_COLUMNS).select(
        F.lit("resources").alias("table_name"), "row_text"
    )
    return logs.unionByName(res)


def read_logs_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stores ``access_logs`` as text, then loads it back with its time typed."""
    output = output or fresh_path(spark, "access_logs_text")
    delimited.write_table(access_logs(spark, data_dir), output, ACCESS_LOG_COLUMNS)
    return delimited.read_access_logs(spark, output)


def detect_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The eight rules over access logs and resources stored as text and read back by header.

    The log text is parsed once; the rules share the typed rows."""
    output = output or fresh_path(spark, "stored_tables")
    logs_path, resources_path = store_normalized_text(spark, data_dir, output)
    logs = stored(rules.rule_inputs(delimited.read_access_logs(spark, logs_path), thresholds), "rule-inputs")
    return rules.all_findings(delimited.read_resources(spark, resources_path), logs, thresholds)


def write_report_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    generated_at: datetime | None = None,
    single_document: bool = False,
) -> DataFrame:
    """Saves every report of ``report_findings`` and returns the findings as read back."""
    output = output or fresh_path(spark, "reports")
    report_io.write_reports(
        report_findings(spark, data_dir), output, report_io.utc_stamp(generated_at), single_document=single_document
    )
    if single_document:
        docs = report_io.read_report_documents(spark, output)
        return rank_findings(docs.drop("generated_at")).select(
            "report_id", "position", "severity", "rule", "resource_id", "reason"
        )
    return report_io.read_written_findings(spark, output)


def write_access_logs_by_date(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stores ``access_logs`` partitioned by event date and returns rows per stored date.

    Only the dates being written are replaced (dynamic partition overwrite); untimed
    rows share one null-date partition.
    """
    output = output or fresh_path(spark, "access_logs_by_date")
    write_logs_by_date(access_logs(spark, data_dir), output)
    stored = spark.read.parquet(output)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def write_logs_by_date(logs: DataFrame, path: str) -> None:
    """Writes access-log rows under ``event_date=`` folders, replacing only the dates present
    in ``logs`` (dynamic partition overwrite); readers filtering on event_date then list
    and read just those folders."""
    dated = logs.withColumn("event_date", F.to_date("timestamp"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
