"""Daily audits and behaviour queries on small made-up activity."""

import datetime as dt
import itertools
import math
import random
import re

import pytest

from cirrus.operators import behaviour
from cirrus.plans import daily
from cirrus.sources import reports
from tests.conftest import rows

LOGS = "timestamp timestamp_ntz, user string, ip_address string, action string, resource_id string, status string"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def calls(spark, *rows):
    return spark.createDataFrame([(at(t), user, "1.1.1.1", action, resource, "success") for t, user, action, resource in rows], LOGS)


def test_days_take_the_latest_snapshot_by_then(spark):
    snapshots = spark.createDataFrame([("S3", at("04T23:59:59")), ("S3", at("04T01:00")), ("S3", at("11T00:00")), ("IAM", at("12T06:00"))], "resource_type string, snapshot_at timestamp")
    dates = spark.createDataFrame([(at(f"{d}T00").date(),) for d in ("03", "04", "10", "11", "12")], "audit_date date")
    found = rows(daily.snapshots_by_date(snapshots, dates))
    expected = [("04", "S3", "04T23:59:59"), ("10", "S3", "04T23:59:59"), ("11", "S3", "11T00:00"), ("12", "S3", "11T00:00"), ("12", "IAM", "12T06:00")]
    assert found == sorted([(at(f"{d}T00").date(), t, at(s)) for d, t, s in expected], key=repr)


def test_a_day_audited_again_replaces_only_its_own_report(spark, data_root, scratch):
    tables, first, second = f"{data_root}/sf0.001", dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    whole = rows(daily.daily_audits(spark, tables).where(f"audit_date in ('{first}', '{second}')"))
    daily.daily_audits(spark, tables, scratch, [first, second], generated_at=at("07T00"))
    again = daily.daily_audits(spark, tables, scratch, [second], generated_at=at("08T00"))
    assert rows(again) == [r for r in whole if r[0] == second] != []
    heads, found = reports.read_dated_reports(spark, scratch)
    stamps = {h["audit_date"]: (h["generated_at"][:10], h["summary"]["total"]) for h in heads.collect()}
    assert stamps == {day: (stamp, sum(r[0] == day for r in whole)) for day, stamp in ((first, "2024-03-07"), (second, "2024-03-08"))}
    assert rows(found.drop("position")) == whole
    assert sorted(r["position"] for r in found.where(f"audit_date = '{first}'").collect()) == list(range(1, stamps[first][1] + 1))


def test_a_day_without_findings_has_a_report_and_leaves_no_old_rows(spark, scratch):
    day = at("05T00").date()
    dates = spark.createDataFrame([(day,)], "audit_date date")
    found = spark.createDataFrame([(day, "LOW", "Monitoring Disabled", "i-1", "r")], "audit_date date, severity string, rule string, resource_id string, reason string")
    reports.write_dated_reports(found, dates, scratch, "first")
    reports.write_dated_reports(found.where("false"), dates, scratch, "second")
    heads, left = reports.read_dated_reports(spark, scratch)
    assert [(h["generated_at"], h["summary"]["total"]) for h in heads.collect()] == [("second", 0)] and left.count() == 0


def test_sequences_keep_their_order_and_time_limit(spark):
    logs = calls(
        spark,
        ("05T23:00", "a", "ConsoleLogin", "unknown"),
        ("05T23:00", "a", "ConsoleLogin", "unknown"),
        ("05T23:30", "a", "GetObject", "early"),
        ("06T01:00", "a", "PutBucketPolicy", "b1"),
        ("06T01:00", "a", "GetObject", "same-second"),
        ("06T23:00", "a", "GetObject", "last-second"),
        ("06T23:00:01", "a", "GetObject", "late"),
        ("05T10:00", "b", "ConsoleLogin", "unknown"),
        ("06T09:00", "b", "PutBucketAcl", "b2"),
        ("06T10:00:01", "b", "GetObject", "b2"),
        ("05T10:00", "c", "GetObject", "b2"),
        ("05T11:00", "c", "PutBucketAcl", "b2"),
    )
    assert [tuple(r) for r in behaviour.attack_sequences(logs).collect()] == [
        ("a", at("05T23:00"), at("06T01:00"), at("06T01:00"), ["b1"], ["last-second", "same-second"])
    ]


def test_lists_of_a_busy_account_are_not_sent_between_tasks(spark):
    # 60 sign-ins that are each followed by a change and by access to the same 200 objects.
    signins = [(f"05T10:{i:02}", "u", "ConsoleLogin", "x") for i in range(60)]
    reads = [(f"05T12:{i % 60:02}", "u", "GetObject", f"b{i:03}") for i in range(200)]
    found = behaviour.attack_sequences(calls(spark, *signins, ("05T11:00", "u", "PutBucketAcl", "b0"), *reads))
    assert {(tuple(r["changed"]), len(r["accessed"])) for r in found.collect()} == {(("b0",), 200)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin\b", plan)) == 1 and plan.index("Join") < plan.index("Aggregate")


def test_steps_run_on_through_slots_and_equal_seconds(spark):
    # One session over two half-hour slots; three equal calls within a second.
    logs = calls(spark, *[("05T10:29", "u", "b", "x")] * 3, ("05T10:29", "u", "a", "x"), ("05T10:31", "u", "c", "x"), ("06T10:00", "u", "a", "x"), ("06T10:01", "u", "b", "x"))
    steps = behaviour.action_steps(logs)
    assert rows(steps, "a", "b", "n") == [("a", "b", 1), ("a", "b", 1), ("b", "b", 2), ("b", "c", 1)]
    found = {r["session_start"].day: r for r in behaviour.unusual_action_order(steps, 3).collect()}
    assert found[6]["surprise"] == pytest.approx(-math.log2(2 / 4)) and found[6]["rarest_step"] == "a > b"
    assert found[5]["steps"] == 4 and found[5]["surprise"] == pytest.approx((-math.log2(2 / 4) + 3 * math.log2(3)) / 4)
    assert found[5]["rarest_step"] == "b > b"


def test_lasting_changes_are_dated(spark):
    level = [2] * 10 + [9] * 10
    busy = [(f"{d + 1:02}T12:00:{i:02}", "u", "x", "x") for d, n in enumerate(level) for i in range(n)]
    steady = [(f"{d + 1:02}T12:00", "v", "x", "x") for d in range(20)]
    brief = [(f"{d:02}T12:00", "w", "x", "x") for d in (8, 9, 9)]
    [(user, day, before, after, strength)] = behaviour.activity_shifts(calls(spark, *busy, *steady, *brief)).collect()
    assert (user, day, before, after) == ("u", at("11T00").date(), 2, 9) and strength == pytest.approx(1)


def test_frequent_sequences_equal_those_listed_one_by_one(spark):
    # Sessions of one to forty calls, some within a second, some lasting for many half hours.
    chance, logs, held = random.Random(3), [], {}
    for user in "abcde":
        for day in range(1, 13):
            time, own = at(f"{day:02}T01:00"), set()
            for _ in range(chance.choice([1, 2, 5, 40])):
                own.add((time, chance.choice(["Get", "Put", "List"])))
                time += dt.timedelta(seconds=chance.choice([0, 1, 60, 1500, 1800]))
            logs += [(time, user, action) for time, action in own]
            steps = [action for action, _ in itertools.groupby(action for _, action in sorted(own))]
            for sequence in {tuple(steps[i : i + n]) for n in (2, 3, 4) for i in range(len(steps) - n + 1)}:
                held.setdefault(sequence, []).append(user)
    expected = {s: (len(s), len(users), len(set(users))) for s, users in held.items() if len(users) >= 10}
    made = spark.createDataFrame([*logs, *logs[:50], (None, "a", "Get"), (at("01T01:00"), None, "Get"), (at("01T01:00"), "a", None)], "timestamp timestamp_ntz, user string, action string")
    found = behaviour.frequent_action_sequences(made)
    assert {tuple(r["actions"]): tuple(r)[1:] for r in found.collect()} == expected != {}
    assert behaviour.frequent_action_sequences(made.where("false")).count() == 0
