import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cirrus.config import Thresholds
from cirrus.operators import rules
from cirrus.schemas import ACCESS_LOG_DDL, RESOURCE_DDL
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def log(user, seconds, status="fail", action="GetObject", ip="10.0.0.1"):
    ts = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (ts, user, ip, action, "unknown", status)


def logs(spark, entries):
    return spark.createDataFrame(entries, ACCESS_LOG_DDL)


def flagged(df):
    return {r.resource_id: r for r in df.collect()}


def test_brute_force_window_is_closed_at_both_ends(spark):
    entries = [log("a", s) for s in (0, 60, 120, 200, 300)]
    entries += [log("b", s) for s in (0, 60, 120, 200, 301)]
    entries += [log("c", 5) for _ in range(5)]
    got = flagged(rules.brute_force(logs(spark, entries)))
    assert set(got) == {"user:a", "user:c"}


def test_brute_force_total_counts_every_failure(spark):
    entries = [log("d", s, action="DeleteObject") for s in (0, 10, 20, 30, 40)]
    entries += [log("d", 3600), log("d", None), log("d", 50, status="success")]
    got = flagged(rules.brute_force(logs(spark, entries)))
    assert got["user:d"].total_failures == 7
    assert "7" in got["user:d"].reason and "5" in got["user:d"].reason


def test_brute_force_ignores_untimed_and_anonymous(spark):
    entries = [log("e", None) for _ in range(5)] + [log(None, 0) for _ in range(5)]
    assert rules.brute_force(logs(spark, entries)).count() == 0


def test_suspicious_ip_window_and_earliest(spark):
    login = "ConsoleLogin"
    entries = [
        log("f", 0, "success", login, "10.0.0.1"),
        log("f", 1800, "success", login, "10.0.0.2"),
        log("g", 0, "success", login, "10.0.0.1"),
        log("g", 1801, "success", login, "10.0.0.2"),
        log("h", 0, "fail", login, "45.0.0.9"),
        log("h", 10, "success", login, "103.0.0.1"),
        log("h", 7200, "success", login, "1.1.1.1"),
        log("h", 7201, "success", login, "2.2.2.2"),
        log("h", 7202, "success", login, "3.3.3.3"),
        log("h", 7203, "success", login, "4.4.4.4"),
        log("i", 0, "success", "GetObject", "9.9.9.9"),
        log("i", 1, "success", login, "8.8.8.8"),
        log("i", 2, "success", login, None),
    ]
    got = flagged(rules.suspicious_ip(logs(spark, entries)))
    assert set(got) == {"user:f", "user:h"}
    assert got["user:h"].ip_count == 2
    assert got["user:h"].ips == "103.0.0.1, 45.0.0.9"


def test_admin_overuse_by_calendar_day(spark):
    day1 = [log("admin", s, "success") for s in range(0, 50, 10)]
    day2 = [log("admin", 86400 + s, "success") for s in range(0, 50, 10)]
    midnight = [log("admin", 86400 * 3 - 50_400 + s, "success") for s in (-2, -1)]  # made-up split across midnight
    other = [log("admin2", s, "success") for s in range(10)]
    got = rules.admin_overuse(logs(spark, day1 + day2 + midnight + other)).collect()
    assert sorted((r.activity_date, r.event_count) for r in got) == [
        (dt.date(2024, 3, 1), 5),
        (dt.date(2024, 3, 2), 5),
    ]


def test_resource_rules_single_pass(spark):
    res = spark.createDataFrame(
        [
            ("b1", "S3", True, None, "read-only", False, None),
            ("b2", "S3", None, None, "read-only", None, None),
            ("i1", "EC2", True, 22, "admin", False, False),
            ("i2", "EC2", False, 22, "user", True, None),
            ("r1", "IAM", False, None, "admin", True, None),
        ],
        RESOURCE_DDL,
    )
    got = rows(rules.resource_findings(res), "rule", "resource_id")
    assert got == sorted(
        [
            ("Public Storage", "b1"),
            ("No Encryption", "b1"),
            ("Open SSH Port", "i1"),
            ("Over-Privileged Role", "i1"),
            ("No Encryption", "i1"),
            ("Monitoring Disabled", "i1"),
            ("Over-Privileged Role", "r1"),
        ],
        key=repr,
    )
    one_by_one = None
    for f in (rules.public_storage, rules.open_ssh, rules.overprivileged_role, rules.no_encryption, rules.monitoring_disabled):
        one_by_one = f(res) if one_by_one is None else one_by_one.unionByName(f(res))
    assert rows(one_by_one) == rows(rules.resource_findings(res))


def brute_force_by_definition(entries, n, w):
    out = {}
    by_user = {}
    for ts, user, _, _, _, status in entries:
        if user is None or status != "fail":
            continue
        by_user.setdefault(user, []).append(ts)
    for user, times in by_user.items():
        timed = [t for t in times if t is not None]
        if any(sum(1 for u in timed if t <= u <= t + dt.timedelta(seconds=w)) >= n for t in timed):
            out["user:" + user] = len(times)
    return out


def suspicious_by_definition(entries, k, w):
    out = {}
    by_user = {}
    for ts, user, ip, action, _, _ in entries:
        if action == "ConsoleLogin" and user is not None and ts is not None and ip is not None:
            by_user.setdefault(user, []).append((ts, ip))
    for user, pts in by_user.items():
        for t, _ in sorted(pts):
            ips = sorted({ip for u, ip in pts if t <= u <= t + dt.timedelta(seconds=w)})
            if len(ips) >= k:
                out["user:" + user] = ", ".join(ips)
                break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_window_rules_match_definition_for_any_bucketing(spark, seed):
    rnd = random.Random(seed)
    users = ["u1", "u2", "u3", "admin", None]
    entries = []
    for _ in range(400):
        s = rnd.choice([None] + [rnd.randint(0, 20000) for _ in range(20)])
        entries.append(
            log(
                rnd.choice(users),
                s,
                rnd.choice(["fail", "success"]),
                rnd.choice(["ConsoleLogin", "GetObject"]),
                rnd.choice(["10.0.0.1", "10.0.0.2", "9.9.9.9", None]),
            )
        )
    df = logs(spark, entries).repartition(5)
    for bucket in (300, 1800, 7200):
        t = Thresholds(
            brute_force_failures=4,
            brute_force_window_seconds=300,
            suspicious_ip_count=3,
            suspicious_ip_window_seconds=1800,
            brute_force_bucket_seconds=bucket,
            suspicious_ip_bucket_seconds=bucket,
        )
        bf = {r.resource_id: r.total_failures for r in rules.brute_force(df, t).collect()}
        assert bf == brute_force_by_definition(entries, 4, 300)
        si = {r.resource_id: r.ips for r in rules.suspicious_ip(df, t).collect()}
        assert si == suspicious_by_definition(entries, 3, 1800)


def test_threshold_sweep_matches_rules_and_is_monotone(spark):
    rnd = random.Random(7)
    entries = [
        log(rnd.choice(["a", "b", "c", "d"]), rnd.randint(0, 5000), rnd.choice(["fail", "success"]),
            rnd.choice(["ConsoleLogin", "GetObject"]), rnd.choice(["1.1.1.1", "2.2.2.2", "3.3.3.3"]))
        for _ in range(300)
    ]
    df = logs(spark, entries)
    sweep = {(r.rule, r.N, r.W): r.flagged_users for r in rules.threshold_sweep(df, (3, 5, 8), (60, 300), (2, 3), (300, 1800)).collect()}
    for n in (3, 5, 8):
        for w in (60, 300):
            assert sweep[("Brute Force Attempt", n, w)] == len(brute_force_by_definition(entries, n, w))
    for k in (2, 3):
        for w in (300, 1800):
            assert sweep[("Suspicious IP Behaviour", k, w)] == len(suspicious_by_definition(entries, k, w))
    assert sweep[("Brute Force Attempt", 3, 300)] >= sweep[("Brute Force Attempt", 5, 300)]
    assert sweep[("Brute Force Attempt", 5, 60)] <= sweep[("Brute Force Attempt", 5, 300)]


def test_one_busy_user_is_spread_over_many_partitions(spark):
    # one user with a failure every 20 seconds for a day
    entries = [log("busy", s) for s in range(0, 86400, 20)]
    df = logs(spark, entries).select("user", rules.epoch_seconds(F.col("timestamp")).alias("sec"))
    timed = rules.bucketed_timeline(df, 3600, 300)
    assert timed.filter("anchor").select("bucket").distinct().count() == 24
    assert timed.filter("anchor").count() == len(entries)
    assert timed.filter("NOT anchor").count() == 24 * 15
    got = flagged(rules.brute_force(logs(spark, entries)))
    assert got["user:busy"].total_failures == len(entries)


def test_repeated_sign_ins_do_not_add_addresses(spark):
    login = "ConsoleLogin"
    entries = [log("r", 0, "success", login, "10.0.0.1")] * 4 + [log("r", 5, "success", login, "10.0.0.1")] * 3
    entries += [log("s", 0, "success", login, "10.0.0.1")] * 3 + [log("s", 9, "success", login, "10.0.0.2")]
    got = flagged(rules.suspicious_ip(logs(spark, entries)))
    assert set(got) == {"user:s"}
    assert (got["user:s"].ip_count, got["user:s"].ips) == (2, "10.0.0.1, 10.0.0.2")
