from pyspark.sql import Window
from pyspark.sql import functions as F

from cirrus.operators import findings as fnd
from cirrus.operators.ordering import number_within
from tests.conftest import rows

DDL = "report_id BIGINT, severity STRING, rule STRING, resource_id STRING, reason STRING"


def sample(spark):
    return spark.createDataFrame(
        [
            (1, "LOW", "Monitoring Disabled", "i-1", "r"),
            (1, "HIGH", "Open SSH Port", "i-1", "r"),
            (1, "HIGH", "Public Storage", "b-1", "r"),
            (1, "CRITICAL", "Public Storage", "b-2", "r"),
            (1, "high", "Custom Rule", "x", "r"),
            (1, "MEDIUM", "No Encryption", "b-1", "r"),
            (1, "MEDIUM", "No Encryption", "b-1", "r"),
            (2, "HIGH", "Brute Force Attempt", "user:a", "r"),
        ],
        DDL,
    )


def test_ranking_order(spark):
    ranked = fnd.rank_findings(sample(spark))
    got = [(r.position, r.severity, r.rule) for r in ranked.filter("report_id = 1").orderBy("position").collect()]
    assert [g[0] for g in got] == list(range(1, 8))
    assert [g[2] for g in got[:2]] == ["Public Storage", "Open SSH Port"]
    assert got[-1][1] in ("CRITICAL", "high") and got[-2][1] in ("CRITICAL", "high")
    assert got[-2][2] == "Public Storage"


def test_number_within_spreads_one_group_over_tasks(spark):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 5003).alias("k"))
    got = number_within(df.repartition(7), ["g"], [F.col("k")], "pos")
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert rows(got, "g", "k", "pos") == rows(expected, "g", "k", "pos")
    single = number_within(df, [], [F.col("k").desc(), F.col("g")], "pos")
    assert sorted(r.pos for r in single.collect()) == list(range(1, 5001))


def test_summary_and_breakdowns(spark):
    df = sample(spark)
    s = {r.report_id: tuple(r)[1:] for r in fnd.summarize(df).collect()}
    assert s == {1: (7, 2, 2, 1), 2: (1, 1, 0, 0)}
    sev = rows(fnd.by_severity(df, severities=["HIGH"]))
    assert sev == sorted(
        [(1, "HIGH", 1, 2), (1, "MEDIUM", 2, 0), (1, "LOW", 3, 0), (2, "HIGH", 1, 1), (2, "MEDIUM", 2, 0), (2, "LOW", 3, 0)],
        key=repr,
    )
    assert rows(fnd.by_severity(df, rules=[]), "count") == [(0,)] * 6
    assert fnd.select_findings(df, severities=[]).count() == 0
    assert fnd.select_findings(df, severities=["HIGH"], rules=["Public Storage"]).count() == 1
    assert fnd.select_findings(df).count() == 8
    by_rule = {(r.report_id, r.rule): (r["count"], r.severity, r.rank_order) for r in fnd.by_rule(df).collect()}
    assert by_rule[(1, "Public Storage")] == (2, "HIGH", 5)
    assert by_rule[(1, "No Encryption")] == (2, "MEDIUM", 4)
    assert by_rule[(1, "Custom Rule")][2] == 1
    names = rows(fnd.distinct_rules(df).filter("report_id = 1"), "rule", "rule_order")
    assert [n[0] for n in sorted(names, key=lambda x: x[1])] == sorted(n[0] for n in names)


def test_by_resource_and_explain(spark):
    df = sample(spark)
    res = {(r.report_id, r.resource_id): r for r in fnd.by_resource(df).collect()}
    b1 = res[(1, "b-1")]
    assert (b1.findings, b1.rules, b1.worst_severity) == (3, ["No Encryption", "Public Storage"], "HIGH")
    assert res[(1, "b-2")].worst_severity == "CRITICAL"
    guidance = spark.createDataFrame([("Public Storage", "why", "fix")], "rule STRING, why_dangerous STRING, real_world_fix STRING")
    out = fnd.explain(df, guidance)
    assert out.count() == 8
    assert out.filter("why_dangerous IS NOT NULL").count() == 2


def test_severity_trend(spark):
    df = spark.createDataFrame(
        [
            (5, "2024-03-02T00:00:00+00:00", "HIGH"),
            (5, None, "LOW"),
            (3, "2024-03-01T00:00:00+00:00", "HIGH"),
            (9, None, "LOW"),
        ],
        "report_id BIGINT, generated_at STRING, severity STRING",
    )
    got = {r.report_id: (r.report_order, r.generated_at, r.total, r.delta_total) for r in fnd.severity_trend(df).collect()}
    assert got == {3: (1, "2024-03-01T00:00:00+00:00", 1, None), 5: (2, "2024-03-02T00:00:00+00:00", 2, 1), 9: (3, "unknown", 1, -1)}


def test_resource_risk(spark):
    rows_in = spark.createDataFrame(
        [
            ("HIGH", "Public Storage", "b1", "S3", "r"),
            ("MEDIUM", "No Encryption", "b1", "S3", "r"),
            ("LOW", "Monitoring Disabled", "i1", "EC2", "r"),
            ("LOW", "Monitoring Disabled", "i1", "EC2", "r"),
        ],
        "severity STRING, rule STRING, resource_id STRING, resource_type STRING, reason STRING",
    )
    got = {r.resource_id: r for r in fnd.resource_risk(rows_in).collect()}
    assert (got["b1"].findings, got["b1"].rules, got["b1"].worst_severity, got["b1"].risk_score) == (
        2, ["No Encryption", "Public Storage"], "HIGH", 5,
    )
    assert (got["i1"].findings, got["i1"].rules, got["i1"].risk_score) == (2, ["Monitoring Disabled"], 2)
