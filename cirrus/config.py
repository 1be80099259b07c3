"""Rule thresholds, rule catalogue, severity order and policy classes."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Tunable limits of the three behaviour rules.

    ``*_bucket_seconds`` sets how finely a user's timeline is cut into independent
    pieces for the sliding-window rules; it must be at least the rule's window and only
    affects parallelism, never results.
    """

    brute_force_failures: int = 5
    brute_force_window_seconds: int = 300
    suspicious_ip_count: int = 2
    suspicious_ip_window_seconds: int = 1800
    admin_daily_actions: int = 5
    admin_user: str = "admin"
    brute_force_bucket_seconds: int = 3600
    suspicious_ip_bucket_seconds: int = 7200


DEFAULT_THRESHOLDS = Thresholds()

# Rule names, their numbers (report order) and severities.
PUBLIC_STORAGE = "Public Storage"
OPEN_SSH = "Open SSH Port"
OVERPRIVILEGED_ROLE = "Over-Privileged Role"
NO_ENCRYPTION = "No Encryption"
BRUTE_FORCE = "Brute Force Attempt"
SUSPICIOUS_IP = "Suspicious IP Behaviour"
ADMIN_OVERUSE = "Admin Overuse"
MONITORING_DISABLED = "Monitoring Disabled"

RULE_ORDER = [
    PUBLIC_STORAGE,
    OPEN_SSH,
    OVERPRIVILEGED_ROLE,
    NO_ENCRYPTION,
    BRUTE_FORCE,
    SUSPICIOUS_IP,
    ADMIN_OVERUSE,
    MONITORING_DISABLED,
]
UNKNOWN_RULE_RANK = len(RULE_ORDER) + 1

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
SEVERITY_ORDER = [HIGH, MEDIUM, LOW]
UNKNOWN_SEVERITY_RANK = len(SEVERITY_ORDER) + 1

# Weight of one finding of each severity in a resource's risk score.
SEVERITY_WEIGHTS = {HIGH: 3, MEDIUM: 2, LOW: 1}

# Managed policy identifiers that classify an identity role; matched exactly.
POLICY_PREFIX = "arn:aws:iam::aws:policy/"
ADMIN_POLICIES = (POLICY_PREFIX + "AdministratorAccess", POLICY_PREFIX + "PowerUserAccess")
READ_ONLY_POLICIES = (
    POLICY_PREFIX + "ReadOnlyAccess",
    POLICY_PREFIX + "AmazonS3ReadOnlyAccess",
    POLICY_PREFIX + "CloudWatchReadOnlyAccess",
)


@dataclass(frozen=True)
class PolicySets:
    admin: tuple[str, ...] = field(default=ADMIN_POLICIES)
    read_only: tuple[str, ...] = field(default=READ_ONLY_POLICIES)


DEFAULT_POLICY_SETS = PolicySets()

# Successful calls that can change what the configuration rules look at.
CHANGE_ACTIONS = (
    "AttachRolePolicy",
    "DetachRolePolicy",
    "PutRolePolicy",
    "CreateRole",
    "PutBucketAcl",
    "PutBucketPolicy",
    "DeleteBucketPolicy",
    "CreateBucket",
    "ModifyInstanceAttribute",
    "RunInstances",
)

# Ports whose exposure to any address is reported by the port exposure check.
WATCHED_PORTS = (22, 3389)
ANYWHERE_CIDR = "0.0.0.0/0"
