"""Rule jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import DEFAULT_THRESHOLDS, Thresholds
from cirrus.operators import findings, rules
from cirrus.plans.activity import access_logs
from cirrus.plans.inventory import current_resources
from cirrus.sources.tables import stored


def rule_public_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.public_storage(current_resources(spark, data_dir))


def rule_open_ssh(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.open_ssh(current_resources(spark, data_dir))


def rule_overprivileged_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.overprivileged_role(current_resources(spark, data_dir))


def rule_no_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.no_encryption(current_resources(spark, data_dir))


def rule_monitoring_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.monitoring_disabled(current_resources(spark, data_dir))


def resource_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.resource_findings(current_resources(spark, data_dir))


def rule_brute_force(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return rules.brute_force(access_logs(spark, data_dir), thresholds)


def rule_suspicious_ip(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The sign-ins are stored first, as the rule reads them twice: to find windows and to list addresses."""
    signins = access_logs(spark, data_dir).where("action = 'ConsoleLogin'").select("user", "timestamp", "ip_address", "action")
    return rules.suspicious_ip(stored(signins, "sign-ins"), thresholds)


def rule_admin_overuse(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return rules.admin_overuse(access_logs(spark, data_dir), thresholds)


def rule_input_logs(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The access-log rows the three behaviour rules read, stored once in the shared work
    folder, so that the rules share one scan of the raw records instead of three."""
    return stored(rules.rule_inputs(access_logs(spark, data_dir), thresholds), "rule-inputs")


def activity_rules(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return rules.activity_findings(rule_input_logs(spark, data_dir, thresholds), thresholds)


def all_findings(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    logs = rule_input_logs(spark, data_dir, thresholds)
    return rules.all_findings(current_resources(spark, data_dir), logs, thresholds)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.threshold_sweep(rule_input_logs(spark, data_dir))


def resource_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current resources with stacked configuration findings and a weighted risk score."""
    return findings.resource_risk(rules.resource_findings(current_resources(spark, data_dir)))
