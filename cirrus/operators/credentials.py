"""Accounts that an attacker can hold after a break-in, through credentials handed on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.text import strip_blank
from cirrus.sources.tables import stored

HANDOVER_ACTIONS = ("CreateAccessKey", "CreateUser")


def handovers(logs: DataFrame, actions: Sequence[str] = HANDOVER_ACTIONS) -> DataFrame:
    """``issuer``, ``user`` and ``timestamp`` of every call that gave another account credentials."""
    made = (F.col("status") == "success") & F.col("action").isin(list(actions)) & (F.col("resource_id") != "unknown")
    given = logs.where(made & F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("user").alias("issuer"), F.lower(strip_blank(F.col("resource_id"))).alias("user"), "timestamp"
    )
    return given.where("user <> issuer").distinct()


def reached_accounts(entries: DataFrame, given: DataFrame) -> DataFrame:
    """When each account is first in an attacker's hands, and the fewest handovers to it.

    ``entries`` has ``user`` and ``signin_ts``. Each step follows the handovers of the accounts that
    the step before reached, or reached earlier than known, and stores its result. Whoever holds an
    account earlier can do all that one who holds it later can, so the earliest time is enough. The
    steps end with the longest chain.
    """
    step = 0
    reached = entries.groupBy("user").agg(F.min("signin_ts").alias("compromised_at"))
    reached = stored(reached.select("*", F.lit(0).alias("hops"), F.lit(0).alias("step")), "reached-accounts")
    while not (newest := reached.where(F.col("step") == step)).isEmpty():
        step += 1
        holders = newest.select(F.col("user").alias("issuer"), "compromised_at")
        arrivals = given.join(holders, "issuer").where("timestamp >= compromised_at").groupBy("user").agg(
            F.min("timestamp").alias("compromised_at"), F.lit(step).alias("hops"), F.lit(step).alias("step")
        )
        # The step of the earliest time: that of a later arrival doesn't count as news.
        first = F.min(F.struct("compromised_at", "step"))
        merged = reached.unionByName(arrivals).groupBy("user").agg(first.alias("first"), F.min("hops").alias("hops"))
        reached = stored(merged.select("user", "first.compromised_at", "hops", "first.step"), "reached-accounts")
    return reached.drop("step")


def credential_spread(logs: DataFrame, entries: DataFrame, actions: Sequence[str] = HANDOVER_ACTIONS) -> DataFrame:
    """Every account to contain after the sign-ins ``entries``, also those that never act.

    ``issuers`` are the compromised accounts that gave it credentials, ``later_calls`` its own calls
    since. ``logs`` is read several times; store it first.
    """
    given = stored(handovers(logs, actions), "credential-handovers")
    reached = reached_accounts(entries, given)
    holders = reached.select(F.col("user").alias("issuer"), "compromised_at")
    issuers = given.join(holders, "issuer").where("timestamp >= compromised_at").groupBy("user").agg(
        F.array_sort(F.collect_set("issuer")).alias("issuers")
    )
    calls = logs.select("user", "timestamp").join(reached, "user").where("timestamp > compromised_at").groupBy("user").agg(
        F.count(F.lit(1)).alias("later_calls")
    )
    return reached.join(issuers, "user", "left").join(calls, "user", "left").select(
        "user",
        "compromised_at",
        "hops",
        F.coalesce("issuers", F.array().cast("array<string>")).alias("issuers"),
        F.coalesce("later_calls", F.lit(0)).alias("later_calls"),
    )
