import datetime as dt

from cirrus.operators import activity as act
from cirrus.schemas import ACTIVITY_RECORD_DDL
from tests.conftest import rows

RAW_DDL = ACTIVITY_RECORD_DDL + ", log_file STRING, record_index INT, delivered_at TIMESTAMP"


def record(
    event_id,
    user="alice",
    ip="10.0.0.1",
    time="2024-03-01T10:00:00Z",
    name="GetObject",
    error=None,
    console=None,
    params=None,
    identity=True,
    log_file="f1",
    index=0,
    delivered=dt.datetime(2024, 3, 1, 12),
):
    ident = {"type": "IAMUser", "userName": user, "accountId": "1", "arn": None} if identity else None
    return {
        "eventID": event_id,
        "eventTime": time,
        "eventName": name,
        "sourceIPAddress": ip,
        "errorCode": error,
        "userIdentity": ident,
        "responseElements": None if console is None else {"ConsoleLogin": console},
        "requestParameters": params,
        "log_file": log_file,
        "record_index": index,
        "delivered_at": delivered,
    }


def params(bucket=None, instance=None, role=None, user=None, items=None):
    return {
        "bucketName": bucket,
        "instanceId": instance,
        "roleName": role,
        "userName": user,
        "instancesSet": None if items is None else {"items": items},
    }


def frame(spark, recs):
    return spark.createDataFrame(recs, RAW_DDL)


def test_actor_filter_and_quarantine_account_for_every_row(spark):
    recs = [
        record("keep"),
        record("blank-name", user="   "),
        record("no-name", user=None),
        record("empty-name", user=""),
        record("no-identity", identity=False),
        record("no-ip", ip=None),
        record("empty-ip", ip=""),
        record("padded-ip", ip="  "),
    ]
    df = frame(spark, recs)
    kept = {r.eventID for r in act.actor_filter(df).collect()}
    assert kept == {"keep", "blank-name", "padded-ip"}
    q = {r.eventID: r.reason for r in act.quarantine(df).collect()}
    assert q == {
        "no-name": "missing_user",
        "empty-name": "missing_user",
        "no-identity": "missing_user",
        "no-ip": "missing_ip",
        "empty-ip": "missing_ip",
    }
    counts = act.skipped_count(df).first()
    assert (counts.skipped, counts.kept) == (5, 3)


def test_status_rules(spark):
    recs = [
        record("a", error=""),
        record("b", error="AccessDenied"),
        record("c", console="FAILURE"),
        record("d", console="Success"),
        record("e"),
        record("f", console=" failure"),
    ]
    got = dict(rows(frame(spark, recs).select("eventID", act.event_status())))
    assert got == {"a": "success", "b": "fail", "c": "fail", "d": "success", "e": "success", "f": "success"}


def test_resource_id_order_and_fallbacks(spark):
    recs = [
        record("a", params=params(bucket="", role="admin-role")),
        record("b", params=params(items=[])),
        record("c", params=params(items=[{"instanceId": None}, {"instanceId": "i-2"}])),
        record("d", params=params(items=[{"instanceId": "i-1"}])),
        record("e", params=None),
        record("f", params=params(bucket=" B ", instance="i-9")),
        record("g", params=params(user="bob")),
    ]
    got = dict(rows(frame(spark, recs).select("eventID", act.event_resource_id())))
    assert got == {"a": "admin-role", "b": "unknown", "c": "unknown", "d": "i-1", "e": "unknown", "f": " B ", "g": "bob"}


def test_normalize_activity_columns(spark):
    recs = [
        record("a", user="\tKim ", ip=" 1.2.3.4 ", name=None, time="2024-03-01T23:30:00.9-05:00"),
        record("b", user="   ", time="junk"),
        record("c", user="ÄLICE"),
    ]
    got = act.normalize_activity(frame(spark, recs)).collect()
    by_user = {r.user: r for r in got}
    a = by_user["kim"]
    assert a.ip_address == "1.2.3.4" and a.action == "unknown"
    assert a.timestamp == dt.datetime(2024, 3, 1, 23, 30)
    assert by_user[None].timestamp is None
    assert "älice" in by_user
    assert len(got) == 3


def test_nested_fields_defaults(spark):
    recs = [
        record("a", identity=False, params=params(items=[])),
        record("b", user="", console="", params=params(items=[{"instanceId": " i-1"}])),
    ]
    got = {r.eventID: r for r in act.nested_fields(frame(spark, recs)).collect()}
    assert (got["a"].user_name, got["a"].console_result, got["a"].first_item_id) == ("unknown", "unknown", "unknown")
    assert (got["b"].user_name, got["b"].console_result, got["b"].first_item_id) == ("", "", " i-1")


def test_deduplicate_keeps_earliest_delivery(spark):
    early, late = dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 3, 1)
    recs = [
        record("e1", log_file="f2", index=5, delivered=late),
        record("e1", log_file="f1", index=7, delivered=early),
        record("e1", log_file="f1", index=7, delivered=early),
        record("e2", log_file="f9", index=1, delivered=late),
        record("e2", log_file="f3", index=2, delivered=late),
    ]
    got = {r.eventID: r for r in act.deduplicate_events(frame(spark, recs)).collect()}
    assert (got["e1"].log_file, got["e1"].record_index, got["e1"].copies) == ("f1", 7, 3)
    assert (got["e2"].log_file, got["e2"].copies) == ("f3", 2)


def test_profile_of_empty_input(spark):
    empty = act.normalize_activity(frame(spark, []))
    r = act.activity_profile(empty).first()
    assert (r.events, r.users, r.ips, r.actions, r.failures, r.null_times) == (0, 0, 0, 0, 0, 0)
    assert r.first_ts is None and r.last_ts is None
