"""Analytics over saved reports (``report_findings``), one result per report_id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import findings as fnd
from cirrus.sources.tables import REPORT_FINDINGS, RULE_GUIDANCE, load

FINDING_FIELDS = ["report_id", "severity", "rule", "resource_id", "reason"]


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, REPORT_FINDINGS)


def findings_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = fnd.rank_findings(report_findings(spark, data_dir).select(*FINDING_FIELDS))
    return ranked.select("report_id", "position", "severity", "rule", "resource_id", "reason")


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fnd.summarize(report_findings(spark, data_dir))


def findings_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    return fnd.explain(report_findings(spark, data_dir).select(*FINDING_FIELDS), load(spark, data_dir, RULE_GUIDANCE))


def findings_filter(
    spark: SparkSession,
    data_dir: str,
    severities: Iterable[str] | None = None,
    rules: Iterable[str] | None = None,
) -> DataFrame:
    return fnd.select_findings(report_findings(spark, data_dir).select(*FINDING_FIELDS), severities, rules)


def findings_by_severity(
    spark: SparkSession,
    data_dir: str,
    severities: Iterable[str] | None = None,
    rules: Iterable[str] | None = None,
) -> DataFrame:
    return fnd.by_severity(report_findings(spark, data_dir), severities, rules)


def findings_by_rule(
    spark: SparkSession,
    data_dir: str,
    severities: Iterable[str] | None = None,
    rules: Iterable[str] | None = None,
) -> DataFrame:
    return fnd.by_rule(findings_filter(spark, data_dir, severities, rules))


def distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return fnd.distinct_rules(report_findings(spark, data_dir))


def findings_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    return fnd.by_resource(report_findings(spark, data_dir))


def report_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fnd.severity_trend(report_findings(spark, data_dir))
