"""Who still uses which role, and what makes a role an administrator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_POLICY_SETS, PolicySets
from cirrus.operators.inventory import classify_policies, role_policies


def role_uses(logs: DataFrame) -> DataFrame:
    """Successful uses of each role name, by whom, and the last one.

    All other activity shares one row without a name, whose ``last_used`` dates it. Uses are counted
    per role and user before they meet, so a role that everybody takes on is spread over its users.
    """
    used = (
        F.col("user").isNotNull()
        & (F.col("action") == "AssumeRole")
        & (F.col("status") == "success")
        & (F.col("resource_id") != "unknown")
    )
    per_user = logs.groupBy(
        F.when(used, F.col("resource_id")).alias("role_name"), F.when(used, F.col("user")).alias("user")
    ).agg(F.count(F.lit(1)).alias("uses"), F.max("timestamp").alias("last_used"))
    return per_user.groupBy("role_name").agg(
        F.sum("uses").alias("uses"), F.array_sort(F.collect_list("user")).alias("users"), F.max("last_used").alias("last_used")
    )


def role_access_review(roles: DataFrame, uses: DataFrame, policy_sets: PolicySets = DEFAULT_POLICY_SETS) -> DataFrame:
    """One row per role id of ``roles``, the current inventory, with its :func:`role_uses`.

    Activity names roles, so roles that share a name share its uses. ``idle_days`` counts the days
    from the last use to the last activity of all. ``uses`` is read twice; store it first.
    """
    listed = F.coalesce(role_policies(), F.array())
    admin = F.transform(F.filter(listed, lambda p: p.PolicyArn.isin(list(policy_sets.admin))), lambda p: p.PolicyArn)
    latest = uses.agg(F.max("last_used")).scalar()
    return (
        roles.dropDuplicates(["RoleId"])
        .select(
            F.col("RoleId").alias("role_id"),
            F.col("RoleName").alias("role_name"),
            F.col("AccountId").alias("account_id"),
            classify_policies(role_policies(), policy_sets).alias("iam_role"),
            F.array_sort(F.array_distinct(admin)).alias("admin_policies"),
        )
        .join(uses, "role_name", "left")
        .select(
            "role_id",
            "role_name",
            "account_id",
            "iam_role",
            "admin_policies",
            F.coalesce("uses", F.lit(0)).alias("uses"),
            F.coalesce("users", F.array().cast("array<string>")).alias("users"),
            "last_used",
            F.datediff(latest, F.col("last_used")).alias("idle_days"),
        )
    )
