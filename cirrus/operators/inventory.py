"""Normalization of inventory snapshots into the ``resources`` table, and inventory reports.

Buckets, instances and roles are flattened with array higher-order functions inside one
projection per source: no explode, no shuffle. Only the latest snapshot of each source
is the current state; it is selected with a scalar subquery on ``snapshot_at`` so that a
table partitioned by snapshot reads a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.config import ANYWHERE_CIDR, DEFAULT_POLICY_SETS, WATCHED_PORTS, PolicySets
from cirrus.functions.nested import first_element_field, non_empty
from cirrus.schemas import RESOURCE_COLUMNS

# An address range as text: four numbers up to 255 and a prefix length up to 32.
BYTE = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
CIDR = rf"\A{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}/(3[0-2]|[12]?\d)\z"


def _resource_row(
    resource_id: Column,
    resource_type: str,
    public_access: Column,
    port_open: Column,
    iam_role: Column,
    encryption: Column,
    monitoring_enabled: Column,
) -> list[Column]:
    return [
        F.coalesce(resource_id, F.lit("unknown")).alias("resource_id"),
        F.lit(resource_type).alias("resource_type"),
        public_access.alias("public_access"),
        port_open.cast("int").alias("port_open"),
        iam_role.alias("iam_role"),
        encryption.alias("encryption"),
        monitoring_enabled.cast("boolean").alias("monitoring_enabled"),
        F.col("snapshot_at"),
    ]


def bucket_public_access() -> Column:
    """Public unless both BlockPublicAcls and RestrictPublicBuckets are true; unset counts as open."""
    block = F.col("PublicAccessBlockConfiguration")
    return ~F.coalesce(block.BlockPublicAcls & block.RestrictPublicBuckets, F.lit(False))


def bucket_encryption() -> Column:
    """Encrypted when the encryption rule list is non-empty."""
    return F.coalesce(F.size("ServerSideEncryptionConfiguration.Rules") > 0, F.lit(False))


def normalize_buckets(buckets: DataFrame) -> DataFrame:
    """One resource row per bucket row; the role of a bucket is always 'read-only'."""
    return buckets.select(
        *_resource_row(
            F.col("BucketId"),
            "S3",
            bucket_public_access(),
            F.lit(None),
            F.lit("read-only"),
            bucket_encryption(),
            F.lit(None),
        )
    )


def instance_lowest_port() -> Column:
    """Least non-null FromPort over every permission of every security group.

    ToPort, protocol and address ranges are not read, so a 0-65535 rule gives 0 and
    ports 21 and 22 together give 21.
    """
    groups = F.coalesce(F.col("SecurityGroups"), F.array())
    permissions = F.flatten(F.transform(groups, lambda g: F.coalesce(g.IpPermissions, F.array())))
    return F.array_min(F.transform(permissions, lambda p: p.FromPort))


def instance_profile_role() -> Column:
    """'admin' / 'read-only' / 'user' by substrings of the lower-cased profile ARN."""
    arn = F.lower(F.coalesce(F.col("IamInstanceProfile.Arn"), F.lit("")))
    return (
        F.when(arn.contains("admin"), F.lit("admin"))
        .when(arn.contains("read"), F.lit("read-only"))
        .otherwise(F.lit("user"))
    )


def instance_encryption() -> Column:
    """Encrypted only when the first volume says so; later volumes are not read."""
    return F.coalesce(first_element_field("BlockDeviceMappings", "Ebs").Encrypted, F.lit(False))


def instance_monitoring() -> Column:
    return F.coalesce(F.lower(F.col("Monitoring.State")) == "enabled", F.lit(False))


def normalize_instances(instances: DataFrame) -> DataFrame:
    """One resource row per instance row."""
    return instances.select(
        *_resource_row(
            F.col("InstanceId"),
            "EC2",
            non_empty(F.col("PublicIpAddress")),
            instance_lowest_port(),
            instance_profile_role(),
            instance_encryption(),
            instance_monitoring(),
        )
    )


def classify_policies(policies: Column, policy_sets: PolicySets = DEFAULT_POLICY_SETS) -> Column:
    """'admin' if any PolicyArn is in the admin set, else 'read-only' if any is in the
    read-only set, else 'user'. Identifiers match exactly, case and spaces included."""
    listed = F.coalesce(policies, F.array())

    def any_in(members: Sequence[str]) -> Column:
        if not members:
            return F.lit(False)
        return F.exists(listed, lambda p: p.PolicyArn.isin(list(members)))

    return (
        F.when(any_in(policy_sets.admin), F.lit("admin"))
        .when(any_in(policy_sets.read_only), F.lit("read-only"))
        .otherwise(F.lit("user"))
    )


def role_policies() -> Column:
    """Attached policies when there are any, else inline ones."""
    attached = F.col("AttachedPolicies")
    return F.when(F.coalesce(F.size(attached) > 0, F.lit(False)), attached).otherwise(F.col("InlinePolicies"))


def normalize_roles(roles: DataFrame, policy_sets: PolicySets = DEFAULT_POLICY_SETS) -> DataFrame:
    """One resource row per role row: never public, always encrypted."""
    return roles.select(
        *_resource_row(
            F.col("RoleId"),
            "IAM",
            F.lit(False),
            F.lit(None),
            classify_policies(role_policies(), policy_sets),
            F.lit(True),
            F.lit(None),
        )
    )


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot_at; empty when the table is empty."""
    latest = inventory.agg(F.max("snapshot_at")).scalar()
    return inventory.filter(F.col("snapshot_at") == latest)


def normalize_snapshots(buckets: DataFrame, instances: DataFrame, roles: DataFrame) -> DataFrame:
    """Normalized rows of every snapshot of all three sources, with snapshot_at."""
    return normalize_buckets(buckets).unionByName(normalize_instances(instances)).unionByName(normalize_roles(roles))


def normalize_resources(buckets: DataFrame, instances: DataFrame, roles: DataFrame) -> DataFrame:
    """The current ``resources`` table: each source's latest snapshot, duplicates kept."""
    current = normalize_snapshots(latest_snapshot(buckets), latest_snapshot(instances), latest_snapshot(roles))
    return current.select(*RESOURCE_COLUMNS)


def resource_counts_by_type(resources: DataFrame) -> DataFrame:
    """Per resource type: rows, and how many are public, unencrypted, admin and unmonitored."""
    return resources.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count_if(F.col("public_access")).alias("public"),
        F.count_if(~F.col("encryption")).alias("unencrypted"),
        F.count_if(F.col("iam_role") == "admin").alias("admin"),
        F.count_if(~F.col("monitoring_enabled")).alias("unmonitored"),
    )


def _admitting_permissions(instances: DataFrame, ports: Sequence[int]) -> DataFrame:
    """Permissions of the latest snapshot's public instances, once per watched port they admit.

    A permission admits the ports of its range, or all ports when it has the all-protocol
    marker and no range. ``cidrs`` are its address ranges as text.
    """
    watched = F.array(*[F.lit(int(p)) for p in ports])
    current = latest_snapshot(instances).filter(non_empty(F.col("PublicIpAddress")))
    groups = current.select("InstanceId", F.explode("SecurityGroups").alias("g"))
    perms = groups.select("InstanceId", F.col("g.GroupId").alias("GroupId"), F.explode("g.IpPermissions").alias("p"))

    def covers(port: Column) -> Column:
        p = F.col("p")
        ranged = p.FromPort.isNotNull() & p.ToPort.isNotNull() & (p.FromPort <= port) & (port <= p.ToPort)
        all_protocols = p.FromPort.isNull() & (p.IpProtocol == "-1")
        return F.coalesce(ranged | all_protocols, F.lit(False))

    return perms.select(
        "InstanceId", "GroupId", F.col("p.IpRanges.CidrIp").alias("cidrs"), F.explode(F.filter(watched, covers)).alias("port")
    )


def port_exposure(instances: DataFrame, ports: Sequence[int] = WATCHED_PORTS) -> DataFrame:
    """Public instances of the latest snapshot that admit any address on a watched port.

    Unlike the open-SSH rule this reads port ranges, the all-protocol marker and CIDR
    ranges. One row per (InstanceId, port) with the sorted ids of the exposing groups.
    """
    exposed = _admitting_permissions(instances, ports).filter(F.array_contains("cidrs", ANYWHERE_CIDR))
    return exposed.groupBy("InstanceId", "port").agg(F.array_sort(F.collect_set("GroupId")).alias("groups"))


def exposure_by_cidr(instances: DataFrame, ports: Sequence[int] = WATCHED_PORTS) -> DataFrame:
    """Per public instance and watched port, every address range let in, and the widest one.

    Ranges that are not written as ``a.b.c.d/n`` are skipped. Of equally wide ranges the one
    with the lowest address is given.
    """
    ranges = _admitting_permissions(instances, ports).select("InstanceId", "port", F.explode("cidrs").alias("cidr"))
    ranges = ranges.filter(F.col("cidr").rlike(CIDR)).distinct()
    parts = F.transform(F.split("cidr", "[./]"), lambda x: x.cast("int"))
    width = F.struct(F.get(parts, F.lit(4)).alias("prefix"), F.slice(parts, 1, 4).alias("address"), F.col("cidr"))
    return ranges.groupBy("InstanceId", "port").agg(
        F.array_sort(F.collect_set("cidr")).alias("ranges"), F.min(width).alias("_widest")
    ).select("InstanceId", "port", "ranges", F.col("_widest.cidr").alias("widest"), F.col("_widest.prefix").alias("widest_prefix"))


def upsert_snapshot(current: DataFrame | None, snapshot_rows: DataFrame) -> DataFrame:
    """Merges normalized snapshot rows into a resource table keyed by (resource_type, resource_id).

    Settings come from the key's row in its latest snapshot, first_seen and last_seen are
    its least and greatest snapshot_at, and keys missing from later snapshots keep their
    last state. Applying a snapshot twice gives the same table, since a merge only takes
    maxima and minima. ``current`` is the table so far (or None), in the output layout.
    """
    settings = [c for c in RESOURCE_COLUMNS if c not in ("resource_id", "resource_type")]
    incoming = snapshot_rows.select(
        "resource_type",
        "resource_id",
        *settings,
        F.col("snapshot_at").alias("first_seen"),
        F.col("snapshot_at").alias("last_seen"),
    )
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct(*settings), F.struct("last_seen", *settings))
    out = merged.groupBy("resource_type", "resource_id").agg(
        latest.alias("_s"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return out.select("resource_id", "resource_type", *[F.col("_s")[c].alias(c) for c in settings], "first_seen", "last_seen")
