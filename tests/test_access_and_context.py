"""Role reviews, handed-on credentials, activity in context and the file ledger, on small made-up activity."""

import datetime as dt
import random

from cirrus.operators import context, credentials, role_access
from cirrus.schemas import RESOURCE_COLUMNS
from cirrus.sources.tables import stored
from cirrus.streaming import ledger
from cirrus.streaming.sources import RAW_ACTIVITY_STREAM_DDL, raw_activity_stream
from tests.conftest import rows

LOGS = "timestamp timestamp_ntz, user string, ip_address string, action string, resource_id string, status string"
ADMIN = "arn:aws:iam::aws:policy/AdministratorAccess"
POWER = "arn:aws:iam::aws:policy/PowerUserAccess"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def calls(spark, *rows):
    return spark.createDataFrame([(at(t) if t else None, u, "1.1.1.1", a, r, s) for t, u, a, r, s in rows], LOGS)


def test_roles_list_their_users_and_admin_policies(spark):
    arn = "array<struct<PolicyName: string, PolicyArn: string>>"
    attached = [("p", POWER), ("a", ADMIN), ("a", ADMIN), ("x", "other")]
    roles = spark.createDataFrame(
        [("r1", "ops", "1", attached, None), ("r1", "ops", "1", attached, None), ("r2", "ops", "2", [], None), ("r3", "idle", "1", [], [("a", ADMIN)])],
        f"RoleId string, RoleName string, AccountId string, AttachedPolicies {arn}, InlinePolicies {arn}",
    )
    logs = calls(
        spark,
        ("05T23:59", "b", "AssumeRole", "ops", "success"),
        ("04T10:00", "a", "AssumeRole", "ops", "success"),
        (None, "a", "AssumeRole", "ops", "success"),
        ("06T10:00", "a", "AssumeRole", "ops", "fail"),
        ("06T10:00", None, "AssumeRole", "idle", "success"),
        ("07T00:01", "c", "GetObject", "idle", "success"),
    )
    uses = stored(role_access.role_uses(logs), "uses")
    shared = (3, ["a", "b"], at("05T23:59"), 2)
    assert rows(role_access.role_access_review(roles, uses)) == [
        ("r1", "ops", "1", "admin", [ADMIN, POWER], *shared),
        ("r2", "ops", "2", "user", [], *shared),
        ("r3", "idle", "1", "admin", [ADMIN], 0, [], None, None),
    ]
    unused = stored(role_access.role_uses(logs.where("false")), "uses")
    assert {r["uses"] for r in role_access.role_access_review(roles, unused).collect()} == {0}


def test_credentials_spread_only_forward_in_time(spark):
    logs = calls(
        spark,
        ("05T09:00", "eve", "CreateUser", "early", "success"),
        ("05T10:00", "eve", "CreateUser", " Bob ", "success"),
        ("05T10:00", "bob", "CreateAccessKey", "carol", "success"),
        ("05T12:00", "eve", "CreateAccessKey", "carol", "success"),
        ("05T13:00", "carol", "CreateAccessKey", "eve", "success"),
        ("05T14:00", "carol", "CreateAccessKey", "carol", "success"),
        ("05T15:00", "carol", "CreateUser", "failed", "fail"),
        ("05T15:00", "carol", "CreateUser", "  ", "success"),
    )
    entries = spark.createDataFrame([("eve", at("05T10:00")), ("eve", at("05T11:00"))], "user string, signin_ts timestamp_ntz")
    assert rows(credentials.credential_spread(logs, entries)) == [
        ("bob", at("05T10:00"), 1, ["eve"], 0),
        ("carol", at("05T10:00"), 1, ["bob", "eve"], 4),
        ("eve", at("05T10:00"), 0, ["carol"], 1),
    ]
    assert credentials.credential_spread(logs, entries.where("false")).isEmpty()


def test_spread_equals_a_search_of_all_chains(spark):
    rnd = random.Random(5)
    names = [f"u{i}" for i in range(12)]
    made = [(f"05T10:{rnd.randrange(60):02}", *rnd.sample(names, 2)) for _ in range(40)]
    entries = [("u0", "05T10:20"), ("u1", "05T10:05"), ("u0", "05T10:40")]
    times, hops, open_ends = {}, {}, {(u, t, 0) for u, t in entries}
    seen = set()
    while open_ends:
        user, t, n = open_ends.pop()
        seen.add((user, t, n))
        times[user], hops[user] = min(times.get(user, t), t), min(hops.get(user, n), n)
        if n < len(names):
            open_ends |= {(r, s, n + 1) for s, i, r in made if i == user and s >= t} - seen
    logs = calls(spark, *[(t, i, "CreateUser", r, "success") for t, i, r in made])
    start = spark.createDataFrame([(u, at(t)) for u, t in entries], "user string, signin_ts timestamp_ntz")
    found = credentials.credential_spread(logs, start).select("user", "compromised_at", "hops")
    assert rows(found) == sorted((u, at(t), hops[u]) for u, t in times.items())
    assert len(times) > 5


def test_activity_meets_the_settings_of_its_time(spark):
    flags = "public_access boolean, port_open int, iam_role string, encryption boolean, monitoring_enabled boolean"
    utc = dt.timezone.utc
    snapshots = spark.createDataFrame(
        [
            ("b", "S3", True, None, "read-only", True, None, at("04T12:00").replace(tzinfo=utc)),
            ("b", "S3", False, None, "read-only", True, None, at("09T12:00").replace(tzinfo=utc)),
            ("b", "S3", False, None, "read-only", True, None, at("09T12:00").replace(tzinfo=utc)),
            ("r", "IAM", False, None, "admin", True, None, at("04T12:00").replace(tzinfo=utc)),
            ("unknown", "EC2", True, 22, "user", False, False, at("04T12:00").replace(tzinfo=utc)),
        ],
        f"resource_id string, resource_type string, {flags}, snapshot_at timestamp",
    )
    assert set(RESOURCE_COLUMNS) < set(snapshots.columns)
    # The role is named like the bucket.
    roles = spark.createDataFrame([("r", "b", at("04T12:00").replace(tzinfo=utc))], "RoleId string, RoleName string, snapshot_at timestamp")
    times = ["04T11:59:59", "04T12:00", "08T00:00", "09T11:59:59", "09T12:00", "20T00:00", None]
    logs = calls(spark, *[(t, "u", "x", "b", "success") for t in [*times, "20T00:00"]], ("08T00:00", "u", "x", "r", "fail"), ("08T00:00", "u", "x", "unknown", "fail"))
    found = context.activity_in_context(logs, snapshots, roles).collect()
    assert len(found) == 10
    seen = {(r["timestamp"], r["resource_id"]): (r["inventory_id"], r["rules"]) for r in found}
    # Of two resources with one name in one snapshot, the lesser type counts: IAM before S3.
    role, private, nothing = ("r", ["Over-Privileged Role"]), ("b", []), (None, [])
    expected = dict(zip(times, [nothing, role, role, role, private, private, nothing], strict=True))
    assert seen == {(t and at(t), "b"): v for t, v in expected.items()} | {(at("08T00:00"), "r"): role, (at("08T00:00"), "unknown"): nothing}


def test_ledger_counts_files_over_batches_and_restarts(spark, scratch):
    def record(file, index, time="2024-03-05T10:00:00Z", user="u", ip="1.1.1.1", day="05"):
        return {"log_file": file, "record_index": index, "eventTime": time, "userIdentity": {"userName": user}, "sourceIPAddress": ip, "delivered_at": at(f"{day}T12:00")}

    batches = [
        [record("a", 0), record("a", 1, "junk"), record("a", 40_000, user=None)],
        [record("a", 1, "junk", day="04"), record("b", 0, "junk", ip="")],
        [record("a", 0), record("c", 7)],
    ]

    def run():
        source = raw_activity_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        ledger.start_ledger(source, f"{scratch}/ledger", f"{scratch}/checkpoint").awaitTermination()

    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, RAW_ACTIVITY_STREAM_DDL).coalesce(1).write.parquet(f"{scratch}/landing/p{number}")
        if number:
            run()
    expected = [("a", at("04T12:00"), 5, 2, 1, 2), ("b", at("05T12:00"), 1, 0, 1, 0), ("c", at("05T12:00"), 1, 0, 0, 0)]
    assert rows(ledger.read_file_ledger(spark, f"{scratch}/ledger")) == expected
    # A batch that was written but not marked as done is written again.
    entries = spark.read.parquet(f"{scratch}/ledger").where("batch = 1")
    stored(entries.selectExpr("* except (attempt)", "attempt + 1 as attempt"), "again").write.mode("append").parquet(f"{scratch}/ledger")
    assert rows(ledger.read_file_ledger(spark, f"{scratch}/ledger")) == expected
    assert sum(r["records"] for r in ledger.read_batch_counts(spark, f"{scratch}/ledger").collect()) == 7
