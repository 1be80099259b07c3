"""Activity profiles: daily baselines, address spread, and activity on flagged resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# log2 of the theta sketch size: counts below 2**12 distinct values are exact, larger
# ones have a relative standard error of about 1.6%.
THETA_LG_ENTRIES = 12


def daily_baseline(logs: DataFrame, days: int = 7) -> DataFrame:
    """Per (user, day): events, failures, the mean daily count of the ``days`` days
    before (absent days count 0) and the ratio of the day to that mean.

    The mean is null on the user's first active day, when every preceding day lies
    before the user's activity began. Rows are aggregated to one per user and day before
    the window, so a window partition holds at most one row per calendar day.
    """
    daily = (
        logs.filter(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "fail").alias("failures"))
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    per_user = Window.partitionBy("user")
    trailing = Window.partitionBy("user").orderBy(day_no).rangeBetween(-int(days), -1)
    first_day = F.min(day_no).over(per_user)
    mean = F.when(day_no > first_day, F.coalesce(F.sum("events").over(trailing), F.lit(0)) / F.lit(float(days)))
    out = daily.withColumn("baseline_mean", mean.cast("double"))
    ratio = F.when(F.col("baseline_mean") != 0, F.col("events") / F.col("baseline_mean"))
    return out.withColumn("ratio", ratio.cast("double")).select(
        "user", "day", "events", "failures", "baseline_mean", "ratio"
    )


def approx_distinct_ips(logs: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per user: exact event count and theta-sketch estimates of distinct addresses,
    overall and for sign-ins. Sketches merge across partial aggregates, so a user with a
    third of all rows costs no more memory than any other."""
    rows = logs.filter(F.col("user").isNotNull() & F.col("ip_address").isNotNull())
    login_ip = F.when(F.col("action") == "ConsoleLogin", F.col("ip_address"))
    return rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("events"),
        F.theta_sketch_estimate(F.theta_sketch_agg("ip_address", lg_entries)).alias("ips_est"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(login_ip, lg_entries)), F.lit(0)).alias(
            "login_ips_est"
        ),
    )


def activity_on_flagged(logs: DataFrame, resource_findings: DataFrame) -> DataFrame:
    """Who touched each flagged resource, how often, how often it failed, and when.

    Calls are counted per (resource, user) before the join, so a busy resource brings one row
    per user to it. 'unknown' never matches.
    """
    flagged = (
        resource_findings.filter(F.col("resource_id") != "unknown")
        .groupBy("resource_id")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )
    acts = logs.filter(F.col("user").isNotNull() & (F.col("resource_id") != "unknown"))
    counted = acts.groupBy("resource_id", "user").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return counted.join(flagged, "resource_id")
