"""Saved reports: generation time, severity summary and ranked findings.

By default a report set is written distributed, as two line-delimited JSON datasets
partitioned by ``report_id``: ``summary`` (one line per report) and ``findings`` (one
line per finding with its position). As an option each report is written as a single
JSON document ``{generated_at, summary, findings}``: its lines are sorted and streamed into
one file, so a report of any size never has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.config import SEVERITY_ORDER
from cirrus.operators.findings import rank_findings, summarize
from cirrus.schemas import FINDING_COLUMNS, REPORT_DDL


def utc_stamp(moment: datetime | None = None) -> str:
    """ISO 8601 UTC text for a report time; now unless a time is injected."""
    moment = moment or datetime.now(timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).isoformat()


def write_reports(
    findings: DataFrame,
    path: str,
    generated_at: str,
    group_cols: Sequence[str] = ("report_id",),
    single_document: bool = False,
) -> None:
    """Writes one report per group of ``findings`` (severity, rule, resource_id, reason).

    With no group columns all findings form one report, stored as ``report_id=0``; it is
    written with zero counts when there are none.
    """
    group_cols = list(group_cols)
    only = None
    if not group_cols:
        only = findings.sparkSession.range(1).select(F.col("id").alias("report_id"))
        findings = findings.withColumn("report_id", F.lit(0).cast("bigint"))
        group_cols = ["report_id"]
    base = findings.select(*group_cols, *FINDING_COLUMNS)
    ranked = rank_findings(base, group_cols)
    summary = summarize(base, group_cols)
    if only is not None:
        summary = only.join(summary, group_cols, "left").fillna(0)
    summary = summary.select(*group_cols, F.struct("total", *SEVERITY_ORDER).alias("summary"))
    stamp = F.lit(generated_at).alias("generated_at")
    if not single_document:
        summary.select(*group_cols, stamp, "summary").write.mode("overwrite").partitionBy(*group_cols).json(
            f"{path}/summary"
        )
        ranked.select(*group_cols, "position", *FINDING_COLUMNS).write.mode("overwrite").partitionBy(
            *group_cols
        ).json(f"{path}/findings")
        return
    head = F.regexp_replace(F.to_json(F.struct(stamp, "summary")), r"\}$", ', "findings": [')
    comma = F.when(F.col("position") > 1, ",").otherwise("")
    lines = ranked.select(*group_cols, "position", F.concat(comma, F.to_json(F.struct(*FINDING_COLUMNS))).alias("line"))
    edges = F.array(F.struct(F.lit(0).alias("position"), head.alias("line")), F.struct((F.col("summary.total") + 1).alias("position"), F.lit("]}").alias("line")))
    lines = lines.unionByName(summary.select(*group_cols, F.inline(edges)))
    in_order = lines.repartition(*group_cols).sortWithinPartitions(*group_cols, "position")
    in_order.select(*group_cols, "line").write.mode("overwrite").partitionBy(*group_cols).text(path)


def read_written_findings(spark: SparkSession, path: str) -> DataFrame:
    """Findings of a distributed report set, with report_id and position."""
    return spark.read.schema(
        "position BIGINT, severity STRING, rule STRING, resource_id STRING, reason STRING, report_id BIGINT"
    ).json(f"{path}/findings").select("report_id", "position", *FINDING_COLUMNS)


def read_written_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "generated_at STRING, summary STRUCT<total: BIGINT, HIGH: BIGINT, MEDIUM: BIGINT, LOW: BIGINT>, report_id BIGINT"
    ).json(f"{path}/summary")


def write_dated_reports(findings: DataFrame, dates: DataFrame, path: str, generated_at: str) -> None:
    """Writes one report per date of ``dates``, each replacing the one stored for that date before.

    ``findings`` carry ``audit_date``. A report is a folder of JSON lines: its summary at position
    0, with zero counts if there are no findings, then the findings in ranking order. Keeping both
    in one folder means that replacing it leaves nothing of the earlier report.
    """
    key = ["audit_date"]
    base = findings.select(*key, *FINDING_COLUMNS)
    counts = dates.select(*key).join(summarize(base, key), key, "left").fillna(0)
    heads = counts.select(
        *key, F.lit(0).cast("bigint").alias("position"), F.lit(generated_at).alias("generated_at"), F.struct("total", *SEVERITY_ORDER).alias("summary")
    )
    lines = heads.unionByName(rank_findings(base, key), allowMissingColumns=True)
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*key).json(path)


def read_dated_reports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The summaries and the ranked findings of reports stored by date."""
    summary = "generated_at STRING, summary STRUCT<total: BIGINT, HIGH: BIGINT, MEDIUM: BIGINT, LOW: BIGINT>"
    findings = ", ".join(f"{name} STRING" for name in FINDING_COLUMNS)
    lines = spark.read.schema(f"position BIGINT, {summary}, {findings}, audit_date DATE").json(path)
    heads = lines.where("position = 0").select("audit_date", "generated_at", "summary")
    return heads, lines.where("position > 0").select("audit_date", "position", *FINDING_COLUMNS)


def read_report_summaries(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per saved report document: its time ('unknown' if missing), the stored counts and
    how many ``findings`` it lists."""
    return _report_documents(spark, paths).select(
        "report_id", "generated_at", "summary.*", F.coalesce(F.size("findings"), F.lit(0)).cast("bigint").alias("findings")
    )


def read_report_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The findings that saved report documents list; a report without any gives no rows."""
    return _report_documents(spark, paths).select("report_id", "generated_at", F.inline("findings"))


def _report_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Report documents, one per file, written on one line or indented over many.

    They lie in ``report_id=<id>`` folders or are named ``<id>.json``. A missing or null time
    reads as 'unknown'. A corrupt document fails the read.
    """
    docs = (
        spark.read.schema(REPORT_DDL)
        .options(mode="FAILFAST", multiLine="true", pathGlobFilter="[!._]*")
        .json(paths if isinstance(paths, str) else list(paths))
    )
    file = F.col("_metadata.file_path")
    number = F.coalesce(F.regexp_extract(file, r"report_id=(\d+)/[^/]*$", 1).try_cast("bigint"), F.regexp_extract(file, r"/(\d+)\.json$", 1).try_cast("bigint"))
    return docs.select(number.alias("report_id"), F.coalesce("generated_at", F.lit("unknown")).alias("generated_at"), "summary", "findings")
