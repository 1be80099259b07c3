"""The eight audit rules.

Configuration rules (1-4, 8) are predicates on one resource row; all five run in a single
pass that emits an array of matching findings per row and inlines it. Behaviour rules
(5-7) look at each user's activity over time.

The two sliding-window rules anchor a window at every event, ``[t, t + W]`` closed at
both ends. To keep one very active user from landing in a single task, each user's
timeline is cut into buckets of B >= W seconds; a row within W seconds of its bucket's
start is also copied, as a non-anchor, into the previous bucket. Every window anchored
in a bucket then lies wholly inside that bucket plus its copies, so the window work is
partitioned by (user, bucket) and gives exactly the result of an uncut timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import (
    ADMIN_OVERUSE,
    BRUTE_FORCE,
    DEFAULT_THRESHOLDS,
    HIGH,
    LOW,
    MEDIUM,
    MONITORING_DISABLED,
    NO_ENCRYPTION,
    OPEN_SSH,
    OVERPRIVILEGED_ROLE,
    PUBLIC_STORAGE,
    SUSPICIOUS_IP,
    Thresholds,
)
from cirrus.functions.time import epoch_seconds
from cirrus.schemas import FINDING_COLUMNS

RESOURCE_FINDING_COLUMNS = ["severity", "rule", "resource_id", "resource_type", "reason"]
ACTIVITY_FINDING_COLUMNS = ["severity", "rule", "resource_id", "evidence_date", "evidence_count", "reason"]


def minutes_text(seconds: int) -> str:
    """A window length in minutes for reason texts: '5', or '1.5' when not whole."""
    return str(seconds // 60) if seconds % 60 == 0 else f"{seconds / 60:g}"


# ---------------------------------------------------------------- configuration rules


@dataclass(frozen=True)
class ResourceRule:
    number: int
    name: str
    severity: str
    predicate: Column
    reason: Column


def resource_rule_specs() -> list[ResourceRule]:
    rid, rtype = F.col("resource_id"), F.col("resource_type")
    return [
        ResourceRule(
            1,
            PUBLIC_STORAGE,
            HIGH,
            (rtype == "S3") & F.col("public_access"),
            F.format_string("Storage bucket %s is open to public access", rid),
        ),
        ResourceRule(
            2,
            OPEN_SSH,
            HIGH,
            (rtype == "EC2") & (F.col("port_open") == 22) & F.col("public_access"),
            F.format_string("Instance %s has a public address and its lowest open port is 22 (SSH)", rid),
        ),
        ResourceRule(
            3,
            OVERPRIVILEGED_ROLE,
            MEDIUM,
            F.col("iam_role") == "admin",
            F.format_string("%s resource %s carries administrator privileges", rtype, rid),
        ),
        ResourceRule(
            4,
            NO_ENCRYPTION,
            MEDIUM,
            ~F.col("encryption"),
            F.format_string("%s resource %s stores data without encryption", rtype, rid),
        ),
        ResourceRule(
            8,
            MONITORING_DISABLED,
            LOW,
            (rtype == "EC2") & ~F.col("monitoring_enabled"),
            F.format_string("Instance %s runs without detailed monitoring", rid),
        ),
    ]


def resource_findings(
    resources: DataFrame, numbers: Sequence[int] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Findings of the chosen configuration rules (all five by default) in one scan.

    A null flag never matches. One resource row can yield several findings. Columns
    named in ``keep`` (such as ``snapshot_at``) are carried in front of the findings.
    """
    specs = [s for s in resource_rule_specs() if numbers is None or s.number in numbers]
    candidates = F.array(
        *[
            F.struct(
                F.coalesce(s.predicate, F.lit(False)).alias("hit"),
                F.lit(s.severity).alias("severity"),
                F.lit(s.name).alias("rule"),
                F.col("resource_id"),
                F.col("resource_type"),
                s.reason.alias("reason"),
            )
            for s in specs
        ]
    )
    return resources.select(*keep, F.inline(F.filter(candidates, lambda c: c.hit))).select(
        *keep, *RESOURCE_FINDING_COLUMNS
    )


def public_storage(resources: DataFrame) -> DataFrame:
    return resource_findings(resources, [1])


def open_ssh(resources: DataFrame) -> DataFrame:
    return resource_findings(resources, [2])


def overprivileged_role(resources: DataFrame) -> DataFrame:
    return resource_findings(resources, [3])


def no_encryption(resources: DataFrame) -> DataFrame:
    return resource_findings(resources, [4])


def monitoring_disabled(resources: DataFrame) -> DataFrame:
    return resource_findings(resources, [8])


# ---------------------------------------------------------------- timeline buckets


def bucketed_timeline(events: DataFrame, bucket_seconds: int, window_seconds: int, untimed_spread: int = 64) -> DataFrame:
    """Adds ``bucket`` and ``anchor`` to rows with a ``sec`` column (see module doc).

    Rows with a null ``sec`` keep one copy in one of ``untimed_spread`` negative buckets
    chosen by a hash of the row, so untimed rows of a busy user are spread too.
    """
    b = max(int(bucket_seconds), int(window_seconds), 1)
    bucket = F.floor(F.col("sec") / F.lit(b))
    offset = F.col("sec") - bucket * F.lit(b)
    untimed = -1 - F.pmod(F.xxhash64(*events.columns), F.lit(int(untimed_spread)))
    own = F.struct(F.coalesce(bucket, untimed).alias("bucket"), F.lit(True).alias("anchor"))
    borrowed = F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("anchor"))
    copies = F.when(offset < F.lit(int(window_seconds)), F.array(own, borrowed)).otherwise(F.array(own))
    return events.select("*", F.inline(copies))


def _timed(logs: DataFrame) -> Column:
    return epoch_seconds(F.col("timestamp")).alias("sec")


# ---------------------------------------------------------------- rule 5: brute force


def failures_per_second(fails: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts failures (``user``, ``sec``) before anything is sorted: however many calls an
    attack makes, a user keeps one row per second, and one for all untimed failures."""
    return fails.groupBy(*by, "user", "sec").agg(F.count(F.lit(1)).alias("fails"))


def burst_hits(
    fails: DataFrame, failures: int, window_seconds: int, bucket_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Per user and second with failures: ``hit`` when at least ``failures`` of the user's
    failures fall in [sec, sec + W]; untimed failures never hit. ``counted`` is the number of
    failures, zero for the copies made by bucketing, so its sum gives each user's failures.

    A window frame holds at most one row per second of W.
    """
    timed = bucketed_timeline(failures_per_second(fails, by), bucket_seconds, window_seconds)
    ahead = Window.partitionBy(*by, "user", "bucket").orderBy("sec").rangeBetween(0, int(window_seconds))
    within = F.sum("fails").over(ahead)
    return timed.select(
        *by,
        "user",
        F.when(F.col("anchor"), F.col("fails")).otherwise(F.lit(0)).alias("counted"),
        (F.col("anchor") & F.col("sec").isNotNull() & (within >= F.lit(int(failures)))).alias("hit"),
    )


def failure_bursts(
    logs: DataFrame, failures: int, window_seconds: int, bucket_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Per user with failures: ``total_failures`` (all failure rows, untimed included)
    and ``burst`` (some failure at t has ``failures`` failures in [t, t + W]).

    One scan: untimed failures travel through the same shuffle and only count."""
    fails = logs.filter((F.col("status") == "fail") & F.col("user").isNotNull()).select(
        *by, "user", _timed(logs)
    )
    hits = burst_hits(fails, failures, window_seconds, bucket_seconds, by)
    return hits.groupBy(*by, "user").agg(F.sum("counted").alias("total_failures"), F.max("hit").alias("burst"))


def brute_force(logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()) -> DataFrame:
    """Rule 5: users with at least N failed calls (any action) within W seconds.

    ``total_failures`` is the user's failure count over the whole input, not the
    count inside the window.
    """
    n, w = thresholds.brute_force_failures, thresholds.brute_force_window_seconds
    per_user = failure_bursts(logs, n, w, thresholds.brute_force_bucket_seconds, by).filter("burst")
    return brute_force_findings(per_user, thresholds, by)


def brute_force_findings(
    per_user: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Rule 5 findings from flagged (user, total_failures) rows."""
    n, w = thresholds.brute_force_failures, thresholds.brute_force_window_seconds
    return per_user.select(
        *by,
        F.lit(HIGH).alias("severity"),
        F.lit(BRUTE_FORCE).alias("rule"),
        F.concat(F.lit("user:"), F.col("user")).alias("resource_id"),
        F.col("total_failures").cast("bigint").alias("total_failures"),
        F.format_string(
            "User %s has %d failed calls in total, with at least %d of them within %s minutes",
            F.col("user"),
            F.col("total_failures"),
            F.lit(n),
            F.lit(minutes_text(w)),
        ).alias("reason"),
    )


# ---------------------------------------------------------------- rule 6: suspicious IPs


def sign_in_points(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct (user, second, address) of timed sign-ins with a known address.

    Repeats are combined before the shuffle, so a flood of sign-ins from one address brings
    at most one row per second to the windows below.
    """
    return logs.filter(
        (F.col("action") == "ConsoleLogin")
        & F.col("user").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("ip_address").isNotNull()
    ).select(*by, "user", _timed(logs), F.col("ip_address").alias("ip")).distinct()


def address_counts_by_window(
    points: DataFrame, windows: Sequence[int], bucket_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """For every anchored sign-in (user, sec) and window length W: ``n``, the number of
    distinct addresses in [sec, sec + W].

    A sign-in from address x at second s is x's first appearance in the window of every
    anchor t with max(previous x sign-in + 1, s - W) <= t <= s, so each sign-in adds 1 over
    that interval of anchor times, and a running sum over interval starts and ends gives
    every anchor's count. This costs a sort, not a pass over each window. Inside one
    (user, bucket) partition the previous sign-in of x may be missing only when it lies
    before the bucket, where no anchor of the bucket can tell the difference. All window
    lengths share one bucketing (by the longest) and one shuffle.
    """
    widest = max(int(w) for w in windows)
    timed = bucketed_timeline(points.select(*by, "user", "sec", "ip"), max(int(bucket_seconds), widest), widest)
    # One shuffle by (user, bucket) serves both windows below.
    timed = timed.repartition(*by, "user", "bucket")
    same_address = Window.partitionBy(*by, "user", "bucket", "ip").orderBy("sec")
    previous = timed.withColumn("_prev", F.lag("sec").over(same_address))
    lengths = previous.select("*", F.explode(F.array(*[F.lit(int(w)) for w in windows])).alias("W"))
    first_anchor = F.greatest(
        F.coalesce(F.col("_prev") + 1, F.col("sec") - F.col("W")), F.col("sec") - F.col("W")
    )
    events = lengths.select(
        *by,
        "user",
        "bucket",
        "W",
        F.inline(
            F.array(
                F.struct(first_anchor.alias("at"), F.lit(1).alias("d"), F.lit(False).alias("probe")),
                F.struct((F.col("sec") + 1).alias("at"), F.lit(-1).alias("d"), F.lit(False).alias("probe")),
                F.struct(F.col("sec").alias("at"), F.lit(0).alias("d"), F.col("anchor").alias("probe")),
            )
        ),
    )
    running = Window.partitionBy(*by, "user", "bucket", "W").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("n", F.sum("d").over(running))
    return counted.filter("probe").select(
        *by, "user", F.col("at").alias("sec"), F.col("W").cast("int").alias("W"), F.col("n").cast("bigint").alias("n")
    )


def address_counts(points: DataFrame, window_seconds: int, bucket_seconds: int, by: Sequence[str] = ()) -> DataFrame:
    """(user, sec, n) for one window length; see :func:`address_counts_by_window`."""
    return address_counts_by_window(points, [window_seconds], bucket_seconds, by).drop("W")


def window_addresses(
    points: DataFrame, anchors: DataFrame, window_seconds: int, bucket_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """The sorted addresses of the window [sec, sec + W] of each (user, sec) in ``anchors``.

    Anchors are few (one per flagged user); each is matched to the sign-ins of its own
    (user, bucket) partition, so a busy user's timeline is never gathered in one place.
    The anchor table is the end of an aggregation, so rather than counting it first (which
    would run that aggregation twice) the join is left to adaptive execution, which
    broadcasts it when its measured size is under the broadcast threshold.
    """
    b = max(int(bucket_seconds), int(window_seconds), 1)
    timed = bucketed_timeline(points.select(*by, "user", "sec", "ip"), bucket_seconds, window_seconds)
    wanted = anchors.select(*by, "user", F.col("sec").alias("_t0"), F.floor(F.col("sec") / F.lit(b)).alias("bucket"))
    inside = timed.join(wanted, [*by, "user", "bucket"]).filter(
        (F.col("sec") >= F.col("_t0")) & (F.col("sec") <= F.col("_t0") + F.lit(int(window_seconds)))
    )
    return inside.groupBy(*by, "user", F.col("_t0").alias("sec")).agg(F.array_sort(F.collect_set("ip")).alias("ips"))


def earliest_address_windows(
    points: DataFrame,
    counts: DataFrame,
    min_addresses: int,
    window_seconds: int,
    bucket_seconds: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per user, the earliest anchor whose window holds ``min_addresses`` addresses, with
    those addresses: (user, sec, ips)."""
    earliest = counts.filter(F.col("n") >= F.lit(int(min_addresses))).groupBy(*by, "user").agg(F.min("sec").alias("sec"))
    return window_addresses(points, earliest, window_seconds, bucket_seconds, by)


def suspicious_ip(logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()) -> DataFrame:
    """Rule 6: users whose sign-ins show K distinct addresses within W seconds.

    The finding cites the earliest qualifying window, its address count and the
    addresses sorted by code point. Null addresses are ignored.
    """
    k, w = thresholds.suspicious_ip_count, thresholds.suspicious_ip_window_seconds
    b = thresholds.suspicious_ip_bucket_seconds
    points = sign_in_points(logs, by)
    earliest = earliest_address_windows(points, address_counts(points, w, b, by), k, w, b, by)
    return suspicious_ip_findings(earliest, thresholds, by)


def suspicious_ip_findings(
    earliest: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Rule 6 findings from (user, ips) rows, ips sorted."""
    w = thresholds.suspicious_ip_window_seconds
    listed = F.array_join(F.col("ips"), ", ")
    return earliest.select(
        *by,
        F.lit(HIGH).alias("severity"),
        F.lit(SUSPICIOUS_IP).alias("rule"),
        F.concat(F.lit("user:"), F.col("user")).alias("resource_id"),
        F.size("ips").cast("bigint").alias("ip_count"),
        listed.alias("ips"),
        F.format_string(
            "User %s signed in from %d distinct addresses within %s minutes: %s",
            F.col("user"),
            F.size("ips"),
            F.lit(minutes_text(w)),
            listed,
        ).alias("reason"),
    )


# ---------------------------------------------------------------- rule 7: admin overuse


def admin_daily_counts(logs: DataFrame, admin_user: str, by: Sequence[str] = ()) -> DataFrame:
    return (
        logs.filter((F.col("user") == admin_user) & F.col("timestamp").isNotNull())
        .groupBy(*by, F.to_date("timestamp").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def admin_overuse(logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()) -> DataFrame:
    """Rule 7: each calendar day on which the administrator made at least M calls."""
    daily = admin_daily_counts(logs, thresholds.admin_user, by)
    return admin_overuse_findings(daily.filter(F.col("event_count") >= thresholds.admin_daily_actions), thresholds, by)


def admin_overuse_findings(
    daily: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    return daily.select(
        *by,
        F.lit(MEDIUM).alias("severity"),
        F.lit(ADMIN_OVERUSE).alias("rule"),
        F.lit(f"user:{thresholds.admin_user}").alias("resource_id"),
        F.col("activity_date"),
        F.col("event_count"),
        F.format_string(
            "Administrator account made %d calls on %s", F.col("event_count"), F.col("activity_date").cast("string")
        ).alias("reason"),
    )


# ---------------------------------------------------------------- combined


def rule_inputs(logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The access-log rows that some behaviour rule reads: failures, sign-ins and the
    administrator's calls. Staging these once lets rules 5-7 share one scan of the raw
    records; the rules give the same findings over this subset as over all rows."""
    return logs.filter(
        (F.col("status") == "fail") | (F.col("action") == "ConsoleLogin") | (F.col("user") == thresholds.admin_user)
    )


def activity_findings(
    logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, by: Sequence[str] = ()
) -> DataFrame:
    """Rules 5, 6 and 7 with their evidence count (and date, for rule 7).

    With ``by``, columns of ``logs`` such as a date, the rules judge each of their values on its
    own, in the same shuffles, and findings carry those columns in front.
    """
    none_date = F.lit(None).cast("date").alias("evidence_date")
    bf = brute_force(logs, thresholds, by).select(
        *by, "severity", "rule", "resource_id", none_date, F.col("total_failures").alias("evidence_count"), "reason"
    )
    si = suspicious_ip(logs, thresholds, by).select(
        *by, "severity", "rule", "resource_id", none_date, F.col("ip_count").alias("evidence_count"), "reason"
    )
    ao = admin_overuse(logs, thresholds, by).select(
        *by,
        "severity",
        "rule",
        "resource_id",
        F.col("activity_date").alias("evidence_date"),
        F.col("event_count").alias("evidence_count"),
        "reason",
    )
    return bf.unionByName(si).unionByName(ao)


def all_findings(resources: DataFrame, logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Findings of all eight rules as one table, duplicates kept."""
    return resource_findings(resources).select(*FINDING_COLUMNS).unionByName(
        activity_findings(logs, thresholds).select(*FINDING_COLUMNS)
    )


# ---------------------------------------------------------------- threshold sweep


def threshold_sweep(
    logs: DataFrame,
    failure_counts: Sequence[int] = tuple(range(3, 11)),
    failure_windows: Sequence[int] = (60, 300, 900, 3600),
    address_counts_grid: Sequence[int] = (2, 3, 4, 5),
    address_windows: Sequence[int] = (300, 1800, 3600),
    bucket_seconds: int = 7200,
) -> DataFrame:
    """Users flagged by rules 5 and 6 for every grid setting.

    Rule 5: per user, the shortest span holding N consecutive failures is the least
    ``lead(sec, N-1) - sec``; the user is flagged at (N, W) when it is at most W, so one
    sorted pass serves the whole grid. Rule 6: per window length, the largest distinct
    address count of any window (see :func:`address_counts`); flagged at (K, W) when it
    reaches K.
    """
    widest = max(failure_windows)
    fails = logs.filter((F.col("status") == "fail") & F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    # No setting asks for more failures than this, so a second needs no more rows.
    most = F.least("fails", F.lit(max(1, *[int(n) for n in failure_counts]))).cast("int")
    fails = failures_per_second(fails.select("user", _timed(logs))).select("user", "sec", F.explode(F.array_repeat("fails", most)).alias("fails"))
    fails = bucketed_timeline(fails, max(bucket_seconds, widest), widest)
    order = Window.partitionBy("user", "bucket").orderBy("sec")
    spans = [
        F.when(F.col("anchor"), F.lead("sec", max(int(n), 1) - 1).over(order) - F.col("sec")).alias(f"_s{n}")
        for n in failure_counts
    ]
    shortest = fails.select("user", *spans).groupBy("user").agg(
        *[F.min(f"_s{n}").alias(f"_s{n}") for n in failure_counts]
    )
    fail_cells = [(n, w, F.col(f"_s{n}") <= F.lit(int(w))) for w in failure_windows for n in failure_counts]

    points = sign_in_points(logs)
    counts = address_counts_by_window(points, address_windows, bucket_seconds)
    most = counts.groupBy("user").agg(
        *[F.max(F.when(F.col("W") == int(w), F.col("n"))).alias(f"_a{i}") for i, w in enumerate(address_windows)]
    )
    addr_cells = [
        (k, w, F.col(f"_a{i}") >= F.lit(int(k))) for i, w in enumerate(address_windows) for k in address_counts_grid
    ]

    def grid(per_user: DataFrame, rule: str, cells: list) -> DataFrame:
        tallies = per_user.agg(
            *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_c{j}") for j, (_, _, c) in enumerate(cells)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(int(n)).alias("N"),
                    F.lit(int(w)).alias("W"),
                    F.col(f"_c{j}").alias("flagged_users"),
                )
                for j, (n, w, _) in enumerate(cells)
            ]
        )
        return tallies.select(F.inline(rows))

    return grid(shortest, BRUTE_FORCE, fail_cells).unionByName(grid(most, SUSPICIOUS_IP, addr_cells))
