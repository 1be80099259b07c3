"""Findings analytics: ranking, summaries, guidance lookup, selections and breakdowns.

All operators work on a findings table with ``severity``, ``rule``, ``resource_id`` and
``reason``, optionally grouped by ``report_id`` (pass ``group_cols=[]`` for a single
report). Counting uses partial aggregation; ranking uses :func:`number_within`, so a
large report is never sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import (
    RULE_ORDER,
    SEVERITY_WEIGHTS,
    SEVERITY_ORDER,
    UNKNOWN_RULE_RANK,
    UNKNOWN_SEVERITY_RANK,
)
from cirrus.operators.ordering import number_within

REPORT_KEY = ["report_id"]


def severity_rank(c: Column | None = None) -> Column:
    """1 for HIGH, 2 MEDIUM, 3 LOW (exact text), 4 for anything else, null included."""
    c = F.col("severity") if c is None else c
    expr = F.when(c == SEVERITY_ORDER[0], F.lit(1))
    for i, s in enumerate(SEVERITY_ORDER[1:], start=2):
        expr = expr.when(c == s, F.lit(i))
    return expr.otherwise(F.lit(UNKNOWN_SEVERITY_RANK))


def rule_rank(c: Column | None = None) -> Column:
    """The rule's number, 1 to 8, or 9 for any other rule."""
    c = F.col("rule") if c is None else c
    expr = F.when(c == RULE_ORDER[0], F.lit(1))
    for i, r in enumerate(RULE_ORDER[1:], start=2):
        expr = expr.when(c == r, F.lit(i))
    return expr.otherwise(F.lit(UNKNOWN_RULE_RANK))


def ranking_keys() -> list[Column]:
    """Severity rank, rule number, then resource id and reason by code point."""
    return [severity_rank().asc(), rule_rank().asc(), F.col("resource_id").asc(), F.col("reason").asc()]


def rank_findings(findings: DataFrame, group_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Adds ``position`` from 1 within each report in ranking order."""
    return number_within(findings, group_cols, ranking_keys(), name="position")


def summarize(findings: DataFrame, group_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """total, HIGH, MEDIUM, LOW per report. Unknown severities count in total only."""
    counts = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("severity") == s).alias(s) for s in SEVERITY_ORDER
    ]
    if group_cols:
        return findings.groupBy(*group_cols).agg(*counts)
    return findings.agg(*counts)


def explain(findings: DataFrame, guidance: DataFrame) -> DataFrame:
    """Attaches why_dangerous and real_world_fix by exact rule name; unmatched rules keep nulls."""
    lookup = guidance.select("rule", "why_dangerous", "real_world_fix")
    return findings.join(lookup, on="rule", how="left").select(
        *findings.columns, "why_dangerous", "real_world_fix"
    )


def select_findings(
    findings: DataFrame,
    severities: Iterable[str] | None = None,
    rules: Iterable[str] | None = None,
) -> DataFrame:
    """Rows whose severity and rule are both selected. None selects everything (nulls
    included); an empty selection selects nothing."""
    out = findings
    if severities is not None:
        out = out.filter(F.col("severity").isin(list(severities))) if list(severities) else out.filter(F.lit(False))
    if rules is not None:
        out = out.filter(F.col("rule").isin(list(rules))) if list(rules) else out.filter(F.lit(False))
    return out


def by_severity(
    all_findings: DataFrame,
    severities: Iterable[str] | None = None,
    rules: Iterable[str] | None = None,
    group_cols: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Three rows per report (HIGH, MEDIUM, LOW) counting the selected findings, zero-filled.

    Every report of ``all_findings`` appears, even when the selection removes all of its
    rows; counts are conditional, so no join or cross product is needed.
    """
    sevs = None if severities is None else list(severities)
    rls = None if rules is None else list(rules)

    def selected(sev: str) -> Column:
        cond = F.col("severity") == sev
        if sevs is not None:
            cond = cond & F.lit(sev in sevs)
        if rls is not None:
            cond = cond & (F.col("rule").isin(rls) if rls else F.lit(False))
        return F.count_if(F.coalesce(cond, F.lit(False)))

    counts = [selected(s).alias(f"_c{i}") for i, s in enumerate(SEVERITY_ORDER)]
    per = all_findings.groupBy(*group_cols).agg(*counts) if group_cols else all_findings.agg(*counts)
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("severity"), F.lit(i + 1).alias("severity_order"), F.col(f"_c{i}").alias("count"))
            for i, s in enumerate(SEVERITY_ORDER)
        ]
    )
    return per.select(*group_cols, F.inline(rows))


def by_rule(filtered: DataFrame, group_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Per (report, rule): count, the severity of the rule's first ranked finding, and
    rank_order by count then rule (nulls last) within the report."""
    first = F.min(F.struct(severity_rank().alias("r"), F.col("resource_id"), F.col("reason"), F.col("severity")))
    per = filtered.groupBy(*group_cols, "rule").agg(F.count(F.lit(1)).alias("count"), first.alias("_first"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("count").asc(), F.col("rule").asc_nulls_last())
    return per.select(
        *group_cols,
        "rule",
        "count",
        F.col("_first.severity").alias("severity"),
        F.row_number().over(order).alias("rank_order"),
    )


def distinct_rules(findings: DataFrame, group_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Distinct non-null rule names per report, numbered by code point order."""
    rules = findings.filter(F.col("rule").isNotNull()).select(*group_cols, "rule").distinct()
    order = Window.partitionBy(*group_cols).orderBy("rule")
    return rules.withColumn("rule_order", F.row_number().over(order))


def by_resource(findings: DataFrame, group_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Per (report, resource): finding count, sorted distinct rules and the worst severity.

    The rule list is bounded by the number of distinct rule names.
    """
    rank = F.when(F.col("severity").isNull(), F.lit(UNKNOWN_SEVERITY_RANK + 1)).otherwise(severity_rank())
    worst = F.min(F.struct(rank.alias("r"), F.col("severity").alias("s")))
    return findings.groupBy(*group_cols, "resource_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
        worst["s"].alias("worst_severity"),
    )


def severity_trend(findings: DataFrame) -> DataFrame:
    """Per report: its time text (least non-null, else 'unknown'), counts, order and the
    change in total against the previous report."""
    per = findings.groupBy("report_id").agg(
        F.coalesce(F.min("generated_at"), F.lit("unknown")).alias("generated_at"),
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITY_ORDER],
    )
    unknown_last = F.when(F.col("generated_at") == "unknown", F.lit(1)).otherwise(F.lit(0))
    ordered = number_within(
        per,
        [],
        [unknown_last.asc(), F.col("generated_at").asc(), F.col("report_id").asc()],
        name="report_order",
    )
    previous = ordered.select(
        (F.col("report_order") + 1).alias("_next_order"), F.col("total").alias("_prev_total")
    )
    joined = ordered.join(previous, ordered["report_order"] == previous["_next_order"], "left")
    return joined.select(
        "report_id",
        "generated_at",
        F.col("report_order").cast("int").alias("report_order"),
        "total",
        *SEVERITY_ORDER,
        (F.col("total") - F.col("_prev_total")).alias("delta_total"),
    )


def severity_weight() -> Column:
    """What a finding adds to a risk score; unknown severities add nothing."""
    weight = F.lit(0)
    for severity, points in SEVERITY_WEIGHTS.items():
        weight = F.when(F.col("severity") == severity, F.lit(points)).otherwise(weight)
    return weight


def resource_risk(findings: DataFrame) -> DataFrame:
    """Per resource in current findings: the rules that flag it, how many findings, the
    worst severity and a severity-weighted score, highest risk first when sorted by score.

    One aggregation with partial combine; the rule list is bounded by the rule names.
    """
    worst = F.min(F.struct(severity_rank().alias("r"), F.col("severity").alias("s")))
    return findings.groupBy("resource_id", "resource_type").agg(
        F.count(F.lit(1)).alias("findings"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
        worst["s"].alias("worst_severity"),
        F.sum(severity_weight()).cast("bigint").alias("risk_score"),
    )
