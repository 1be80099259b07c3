"""Questions an investigation asks of users: sessions, risky accounts and breach paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import BRUTE_FORCE, OVERPRIVILEGED_ROLE, SUSPICIOUS_IP
from cirrus.functions.time import epoch_seconds
from cirrus.operators.findings import severity_weight
from cirrus.operators.history import with_activity_names


def with_session_start(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Adds ``sec``, ``slot`` and ``session_start`` to rows that have a user and a time.

    A session ends where a user pauses for more than ``gap_seconds``. Rows in one time slot as
    long as the gap always share a session. So each user's rows are first reduced to one per
    slot, and only these are put in order; the busiest account has 17,520 half-hour slots a year,
    whatever its number of calls.
    """
    known = logs.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    timed = known.withColumn("sec", epoch_seconds(F.col("timestamp")))
    timed = timed.withColumn("slot", F.floor(F.col("sec") / F.lit(max(int(gap_seconds), 1))))
    slots = timed.groupBy("user", "slot").agg(
        F.min("timestamp").alias("first"), F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec")
    )
    in_order = Window.partitionBy("user").orderBy("slot")
    pause = F.col("first_sec") - F.lag("last_sec").over(in_order)
    opening = slots.withColumn("opens", F.when(pause.isNull() | (pause > int(gap_seconds)), F.col("first")))
    sessions = opening.select("user", "slot", F.max("opens").over(in_order).alias("session_start"))
    return timed.join(sessions, ["user", "slot"])


def activity_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Splits each user's timed activity where it pauses for more than ``gap_seconds``."""
    return with_session_start(logs, gap_seconds).groupBy("user", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.count_distinct("ip_address").alias("ips"),
        F.count_distinct(F.when(F.col("resource_id") != "unknown", F.col("resource_id"))).alias("resources"),
        F.array_sort(F.collect_set("action")).alias("actions"),
    )


def user_resource_risk(logs: DataFrame, findings: DataFrame, roles: DataFrame) -> DataFrame:
    """Per user, the calls on flagged resources, each weighted by the rules that flag what it touches.

    ``findings`` are those of the configuration rules, ``roles`` the current role inventory.
    Calls are counted per user and resource before they meet the findings.
    """
    role_names = roles.select(F.col("RoleId").alias("resource_id"), F.col("RoleName").alias("name"))
    flagged = with_activity_names(findings.select("resource_type", "resource_id", "rule", "severity"), role_names)
    weights = flagged.select("name", "rule", "severity").distinct().groupBy("name").agg(F.sum(severity_weight()).alias("weight"))
    calls = logs.where("user is not null").groupBy("user", F.col("resource_id").alias("name")).agg(
        F.count_if(F.col("status") == "success").alias("successes"), F.count_if(F.col("status") == "fail").alias("failures")
    )
    score = F.sum((F.col("successes") + F.col("failures")) * F.col("weight"))
    return calls.join(weights, "name").groupBy("user").agg(
        F.count(F.lit(1)).alias("resources"),
        F.sum("successes").alias("successes"),
        F.sum("failures").alias("failures"),
        score.alias("score"),
    )


def attack_paths(logs: DataFrame, attacks: DataFrame, findings: DataFrame, buckets: DataFrame, roles: DataFrame) -> DataFrame:
    """Attacked users who took on an administrator role, with the exposed buckets of its account.

    ``attacks`` has one row per ``user`` and ``rule`` that flags it, ``findings`` are those of the
    configuration rules; ``buckets`` and ``roles`` are the current inventories.
    """
    signals = attacks.groupBy("user").agg(F.array_sort(F.collect_set("rule")).alias("signals"))
    assumed = (F.col("action") == "AssumeRole") & (F.col("status") == "success") & (F.col("resource_id") != "unknown")
    uses = logs.where(assumed).groupBy("user", F.col("resource_id").alias("RoleName")).agg(F.count(F.lit(1)).alias("uses"))
    admin = findings.where((F.col("resource_type") == "IAM") & (F.col("rule") == OVERPRIVILEGED_ROLE)).select(F.col("resource_id").alias("RoleId"))
    admin_roles = roles.select("RoleId", "RoleName", "AccountId").distinct().join(admin, "RoleId", "left_semi")
    flagged = findings.where("resource_type = 'S3'").select(F.col("resource_id").alias("BucketId"))
    exposed = buckets.join(flagged, "BucketId", "left_semi").groupBy("AccountId").agg(
        F.count_distinct("BucketId").alias("exposed_buckets")
    )
    paths = uses.join(signals, "user").join(admin_roles, "RoleName").join(exposed, "AccountId", "left")
    return paths.select(
        "user",
        F.col("RoleId").alias("role_id"),
        F.col("AccountId").alias("account_id"),
        "signals",
        "uses",
        F.coalesce("exposed_buckets", F.lit(0)).alias("exposed_buckets"),
    )


DAY_SECONDS = 86_400


def compromised_signins(
    logs: DataFrame, burst_failures: int = 5, burst_seconds: int = 300, address_seconds: int = 1800
) -> DataFrame:
    """Successful sign-ins within a day after a burst of failures, or soon after one from another address.

    Calls are first counted per user, second and address. A day's sign-ins look back one day at
    most, so each count also goes to the next day, and users are worked on day by day. A failure
    is counted down again once it is more than a day old. Rows without user or time are left out.
    """
    signs_in = (F.col("action") == "ConsoleLogin") & F.col("ip_address").isNotNull()
    known = logs.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    counts = known.groupBy("user", "timestamp", "ip_address").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.max(signs_in).alias("signs_in"),
        F.max(signs_in & (F.col("status") == "success")).alias("enters"),
    )
    counts = counts.withColumn("sec", epoch_seconds(F.col("timestamp"))).withColumn("day", F.floor(F.col("sec") / DAY_SECONDS))

    seen = counts.select("*", F.col("failures").alias("change"))
    next_day = seen.withColumns({"day": F.col("day") + 1, "enters": F.lit(False)})
    outdated = next_day.where("failures > 0").withColumns(
        {"sec": F.col("sec") + DAY_SECONDS + 1, "change": -F.col("failures"), "failures": F.lit(0), "signs_in": F.lit(False)}
    )
    so_far = Window.partitionBy("user", "day").orderBy("sec")
    failing = Window.partitionBy("user", "day", F.col("failures") > 0).orderBy("sec")
    latest = F.lit(0)
    openings = []
    for back in range(burst_failures):
        latest = latest + F.coalesce(F.lag("failures", back).over(failing), F.lit(0))
        openings.append(F.when(latest >= burst_failures, F.lag("sec", back).over(failing)))
    recent = so_far.rangeBetween(-address_seconds, 0)
    address = F.when(F.col("signs_in"), F.col("ip_address"))
    day_ago = F.col("sec") - DAY_SECONDS
    same_address = Window.partitionBy("user", "day", "ip_address").orderBy("sec")
    judged = (
        seen.unionByName(next_day).unionByName(outdated)
        .withColumn("opening", F.coalesce(*openings))
        .withColumn("opening", F.when((F.col("failures") > 0) & (F.col("sec") - F.col("opening") <= burst_seconds), F.col("opening")))
        .select(
            "user", "sec", "timestamp", "ip_address", "enters",
            F.sum("change").over(so_far).alias("failures"),
            (F.max("opening").over(so_far) >= day_ago).alias("after_burst"),
            (F.min(address).over(recent) != F.max(address).over(recent)).alias("other_address"),
            (F.max(F.when(F.col("failures") > 0, F.col("sec"))).over(same_address) >= day_ago).alias("same_ip"),
        )
        .where("enters and (after_burst or other_address)")
    )
    signals = F.array_compact(
        F.array(F.when(F.col("after_burst"), F.lit(BRUTE_FORCE)), F.when(F.col("other_address"), F.lit(SUSPICIOUS_IP)))
    )
    return judged.join(_calls_after_signins(counts), ["user", "sec"], "left").select(
        "user",
        F.col("timestamp").alias("signin_ts"),
        "ip_address",
        signals.alias("signals"),
        "failures",
        F.coalesce("same_ip", F.lit(False)).alias("same_ip"),
        F.coalesce("later_calls", F.lit(0)).alias("later_calls"),
    )


def _calls_after_signins(counts: DataFrame) -> DataFrame:
    """Per user and second of a successful sign-in, the calls until the next such second."""
    seconds = counts.groupBy("user", "day", "sec").agg(F.sum("calls").alias("calls"), F.max("enters").alias("enters"))
    entry = F.when(F.col("enters"), F.col("sec"))
    earlier_days = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("user", "day").agg(F.max(entry).alias("last")).select(
        "user", "day", F.max("last").over(earlier_days).alias("before")
    )
    today = F.max(entry).over(Window.partitionBy("user", "day").orderBy("sec"))
    since = seconds.join(days, ["user", "day"]).withColumn("since", F.coalesce(today, F.col("before")))
    return since.where("not enters and since is not null").groupBy("user", F.col("since").alias("sec")).agg(
        F.sum("calls").alias("later_calls")
    )
