import datetime as dt

from pyspark.sql import functions as F

from cirrus.config import PolicySets
from cirrus.operators import inventory as inv
from cirrus.schemas import BUCKET_DDL, INSTANCE_DDL, ROLE_DDL
from tests.conftest import rows

SNAP1 = dt.datetime(2024, 3, 4, 6)
SNAP2 = dt.datetime(2024, 3, 11, 6)


def buckets(spark, recs):
    return spark.createDataFrame(recs, BUCKET_DDL + ", snapshot_at TIMESTAMP")


def instances(spark, recs):
    return spark.createDataFrame(recs, INSTANCE_DDL + ", snapshot_at TIMESTAMP")


def roles(spark, recs):
    return spark.createDataFrame(recs, ROLE_DDL + ", snapshot_at TIMESTAMP")


def block(acls, restrict):
    return {"BlockPublicAcls": acls, "IgnorePublicAcls": True, "BlockPublicPolicy": True, "RestrictPublicBuckets": restrict}


def sse(rules):
    return {"Rules": rules}


def test_buckets(spark):
    rule = [{"ApplyServerSideEncryptionByDefault": {"SSEAlgorithm": "AES256", "KMSMasterKeyID": None}}]
    df = buckets(
        spark,
        [
            ("closed", block(True, True), sse(rule), SNAP1),
            ("one-flag", block(True, False), sse([]), SNAP1),
            ("null-flag", block(True, None), sse(None), SNAP1),
            ("unset", None, None, SNAP1),
        ],
    )
    got = {r.resource_id: (r.public_access, r.encryption, r.iam_role) for r in inv.normalize_buckets(df).collect()}
    assert got == {
        "closed": (False, True, "read-only"),
        "one-flag": (True, False, "read-only"),
        "null-flag": (True, False, "read-only"),
        "unset": (True, False, "read-only"),
    }


def perm(from_port, to_port=None, proto="tcp", cidrs=("0.0.0.0/0",)):
    return {"IpProtocol": proto, "FromPort": from_port, "ToPort": to_port, "IpRanges": [{"CidrIp": c} for c in cidrs]}


def group(gid, perms):
    return {"GroupId": gid, "GroupName": gid, "IpPermissions": perms}


def instance(iid, ip="1.2.3.4", groups=None, arn=None, volumes=None, monitoring=None, snap=SNAP1):
    profile = None if arn is None else {"Arn": arn, "Id": "x"}
    return (iid, ip, groups, profile, volumes, None if monitoring is None else {"State": monitoring}, snap)


def vol(flag):
    return {"DeviceName": "/dev/xvda", "Ebs": {"Encrypted": flag, "VolumeId": "v"}}


def test_instances(spark):
    df = instances(
        spark,
        [
            instance("443-22", groups=[group("g1", [perm(443, 443)]), group("g2", [perm(22, 22)])], volumes=[vol(True), vol(False)], monitoring="Enabled"),
            instance("21-22", groups=[group("g1", [perm(21, 22), perm(22, 22)])], arn="arn:x/read-admin-bridge", volumes=[]),
            instance("none", ip="", groups=None, arn="arn:x/spreadsheet-sync", monitoring="pending"),
            instance("null-perms", ip=None, groups=[group("g", None), None, group("h", [perm(None, None, "-1")])], arn="arn:x/NON-ADMIN-jobs"),
            instance("wide", groups=[group("g", [perm(0, 65535)])], volumes=[vol(None)]),
        ],
    )
    got = {r.resource_id: r for r in inv.normalize_instances(df).collect()}
    assert (got["443-22"].port_open, got["443-22"].encryption, got["443-22"].monitoring_enabled, got["443-22"].iam_role) == (22, True, True, "user")
    assert (got["21-22"].port_open, got["21-22"].iam_role, got["21-22"].encryption) == (21, "admin", False)
    assert (got["none"].port_open, got["none"].public_access, got["none"].iam_role, got["none"].monitoring_enabled) == (None, False, "read-only", False)
    assert (got["null-perms"].port_open, got["null-perms"].public_access, got["null-perms"].iam_role) == (None, False, "admin")
    assert (got["wide"].port_open, got["wide"].encryption) == (0, False)


def pol(name):
    return {"PolicyName": name, "PolicyArn": None if name is None else "arn:aws:iam::aws:policy/" + name}


def test_roles(spark):
    df = roles(
        spark,
        [
            ("attached-ro-inline-admin", [pol("ReadOnlyAccess")], [pol("AdministratorAccess")], SNAP1),
            ("empty-attached", [], [pol("AdministratorAccess")], SNAP1),
            ("null-attached", None, [pol("PowerUserAccess")], SNAP1),
            ("padded", [{"PolicyName": "a", "PolicyArn": "arn:aws:iam::aws:policy/AdministratorAccess "}], None, SNAP1),
            ("lower", [{"PolicyName": "a", "PolicyArn": "arn:aws:iam::aws:policy/administratoraccess"}], None, SNAP1),
            ("null-arn", [pol(None), pol("CloudWatchReadOnlyAccess")], None, SNAP1),
            ("nothing", None, None, SNAP1),
        ],
    )
    got = {r.resource_id: (r.iam_role, r.public_access, r.encryption) for r in inv.normalize_roles(df).collect()}
    assert got == {
        "attached-ro-inline-admin": ("read-only", False, True),
        "empty-attached": ("admin", False, True),
        "null-attached": ("admin", False, True),
        "padded": ("user", False, True),
        "lower": ("user", False, True),
        "null-arn": ("read-only", False, True),
        "nothing": ("user", False, True),
    }
    custom = PolicySets(admin=(), read_only=("arn:aws:iam::aws:policy/AdministratorAccess",))
    classes = dict(rows(df.select("RoleId", inv.classify_policies(F.col("AttachedPolicies"), custom))))
    assert classes["padded"] == "user" and classes["null-arn"] == "user"


def test_latest_snapshot_and_upsert(spark):
    b = buckets(
        spark,
        [
            ("old-only", None, None, SNAP1),
            ("kept", block(True, True), None, SNAP1),
            ("kept", None, None, SNAP2),
            ("kept", None, None, SNAP2),
        ],
    )
    i = instances(spark, [instance("i1", snap=SNAP1)])
    r = roles(spark, [])
    current = inv.normalize_resources(b, i, r)
    assert rows(current, "resource_id") == [("i1",), ("kept",), ("kept",)]

    snaps = inv.normalize_snapshots(b, i, r)
    step = None
    for t in (SNAP1, SNAP2, SNAP2):
        step = inv.upsert_snapshot(step, snaps.filter(F.col("snapshot_at") == F.lit(t)))
    at_once = inv.upsert_snapshot(None, snaps)
    assert rows(step) == rows(at_once)
    got = {x.resource_id: x for x in at_once.collect()}
    assert got["kept"].public_access is True
    assert (got["kept"].first_seen, got["kept"].last_seen) == (SNAP1, SNAP2)
    assert got["old-only"].last_seen == SNAP1


def test_port_exposure_reads_ranges_and_cidrs(spark):
    df = instances(
        spark,
        [
            instance("ssh", groups=[group("g1", [perm(22, 22)]), group("g0", [perm(20, 25)])]),
            instance("private", groups=[group("g1", [perm(22, 22, cidrs=("10.0.0.0/8",))])]),
            instance("all", groups=[group("g9", [perm(None, None, "-1")])]),
            instance("no-ip", ip="", groups=[group("g1", [perm(22, 22)])]),
            instance("range", groups=[group("g2", [perm(3000, 4000)])]),
            instance("range", groups=[group("g2", [perm(3000, 4000)])]),
            instance("old", groups=[group("g1", [perm(22, 22)])], snap=dt.datetime(2024, 3, 1)),
        ],
    )
    got = rows(inv.port_exposure(df))
    assert got == sorted(
        [("ssh", 22, ["g0", "g1"]), ("all", 22, ["g9"]), ("all", 3389, ["g9"]), ("range", 3389, ["g2"])], key=repr
    )
