"""Explicit schemas of the raw documents and the normalized tables. Types are never inferred."""

from __future__ import annotations

from pyspark.sql.types import StructType

# One raw activity record, with the fields the audit reads.
ACTIVITY_RECORD_DDL = (
    "eventID STRING, eventTime STRING, eventName STRING, sourceIPAddress STRING, errorCode STRING, "
    "userIdentity STRUCT<type: STRING, userName: STRING, accountId: STRING, arn: STRING>, "
    "responseElements STRUCT<ConsoleLogin: STRING>, "
    "requestParameters STRUCT<bucketName: STRING, instanceId: STRING, roleName: STRING, userName: STRING, "
    "instancesSet: STRUCT<items: ARRAY<STRUCT<instanceId: STRING>>>>"
)

# Raw inventory elements, with the fields the audit reads.
BUCKET_DDL = (
    "BucketId STRING, "
    "PublicAccessBlockConfiguration STRUCT<BlockPublicAcls: BOOLEAN, IgnorePublicAcls: BOOLEAN, "
    "BlockPublicPolicy: BOOLEAN, RestrictPublicBuckets: BOOLEAN>, "
    "ServerSideEncryptionConfiguration STRUCT<Rules: ARRAY<STRUCT<ApplyServerSideEncryptionByDefault: "
    "STRUCT<SSEAlgorithm: STRING, KMSMasterKeyID: STRING>>>>"
)
INSTANCE_DDL = (
    "InstanceId STRING, PublicIpAddress STRING, "
    "SecurityGroups ARRAY<STRUCT<GroupId: STRING, GroupName: STRING, IpPermissions: ARRAY<STRUCT<"
    "IpProtocol: STRING, FromPort: INT, ToPort: INT, IpRanges: ARRAY<STRUCT<CidrIp: STRING>>>>>>, "
    "IamInstanceProfile STRUCT<Arn: STRING, Id: STRING>, "
    "BlockDeviceMappings ARRAY<STRUCT<DeviceName: STRING, Ebs: STRUCT<Encrypted: BOOLEAN, VolumeId: STRING>>>, "
    "Monitoring STRUCT<State: STRING>"
)
ROLE_DDL = (
    "RoleId STRING, "
    "AttachedPolicies ARRAY<STRUCT<PolicyName: STRING, PolicyArn: STRING>>, "
    "InlinePolicies ARRAY<STRUCT<PolicyName: STRING, PolicyArn: STRING>>"
)

ACCESS_LOG_COLUMNS = ["timestamp", "user", "ip_address", "action", "resource_id", "status"]
ACCESS_LOG_DDL = (
    "timestamp TIMESTAMP_NTZ, user STRING, ip_address STRING, action STRING, resource_id STRING, status STRING"
)

RESOURCE_COLUMNS = [
    "resource_id",
    "resource_type",
    "public_access",
    "port_open",
    "iam_role",
    "encryption",
    "monitoring_enabled",
]
RESOURCE_DDL = (
    "resource_id STRING, resource_type STRING, public_access BOOLEAN, port_open INT, iam_role STRING, "
    "encryption BOOLEAN, monitoring_enabled BOOLEAN"
)

FINDING_COLUMNS = ["severity", "rule", "resource_id", "reason"]
FINDING_DDL = "severity STRING, rule STRING, resource_id STRING, reason STRING"

REPORT_DDL = (
    "generated_at STRING, summary STRUCT<total: BIGINT, HIGH: BIGINT, MEDIUM: BIGINT, LOW: BIGINT>, "
    "findings ARRAY<STRUCT<severity: STRING, rule: STRING, resource_id: STRING, reason: STRING>>"
)


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
