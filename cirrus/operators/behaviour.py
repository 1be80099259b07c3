"""Behaviour that no single rule names: escalation paths, odd orders of actions, lasting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.time import epoch_seconds
from cirrus.operators.investigation import with_session_start
from cirrus.operators.rules import bucketed_timeline

SIGN_INS = ("ConsoleLogin",)
POLICY_CHANGES = ("AttachRolePolicy", "PutRolePolicy", "UpdateAssumeRolePolicy", "PutBucketPolicy", "DeleteBucketPolicy", "PutBucketAcl")
DATA_ACCESS = ("GetObject",)

DAY_SECONDS = 86_400


def attack_sequences(
    logs: DataFrame,
    within_seconds: int = DAY_SECONDS,
    sign_ins: Sequence[str] = SIGN_INS,
    changes: Sequence[str] = POLICY_CHANGES,
    access: Sequence[str] = DATA_ACCESS,
) -> DataFrame:
    """Successful sign-ins followed by a policy change and then by data access, all ``within_seconds``.

    One row per user and second of such a sign-in, with the first change after it, the first
    access after that, the resources changed until then and those read in the rest of the time.

    The order of events is followed on one row per user, second and kind of step, in time buckets,
    so neither repeated calls nor a busy account fill a task.
    """
    kind = F.when(F.col("action").isin(*sign_ins), "sign-in").when(F.col("action").isin(*changes), "change")
    kind = kind.when(F.col("action").isin(*access), "access")
    known = F.col("user").isNotNull() & F.col("timestamp").isNotNull() & (F.col("status") == "success")
    steps = logs.where(known).select("user", epoch_seconds(F.col("timestamp")).alias("sec"), kind.alias("kind"), "resource_id").where("kind is not null")

    timeline = bucketed_timeline(steps.select("user", "sec", "kind").distinct(), 7 * within_seconds, within_seconds + 1)
    # Read backwards, the least time so far is that of the next step.
    ahead = Window.partitionBy("user", "bucket").orderBy(F.desc("sec"))
    timeline = timeline.withColumn("access", F.min(F.when(F.col("kind") == "access", F.col("sec"))).over(ahead))
    change = F.when(F.col("kind") == "change", F.struct(F.col("sec").alias("change"), "access"))
    timeline = timeline.withColumn("next", F.min(change).over(ahead))
    found = timeline.where((F.col("kind") == "sign-in") & F.col("anchor") & (F.col("next.access") <= F.col("sec") + within_seconds))
    found = found.select("user", "sec", "next.change", "next.access")

    # Sign-ins of half that time share one row of the resources touched from then on.
    block = within_seconds // 2 + 1
    until = F.col("sec") + within_seconds
    touched = _touched_ahead(steps.where("kind <> 'sign-in' and resource_id <> 'unknown'"), block, within_seconds // block + 1)
    listed = found.withColumn("block", F.floor(F.col("sec") / block)).join(touched, ["user", "block"], "left")
    return listed.select(
        "user",
        *[_clock(F.col(sec)).alias(name) for sec, name in (("sec", "signin_ts"), ("change", "change_ts"), ("access", "access_ts"))],
        _touched_within("changes", F.col("sec"), F.col("access")).alias("changed"),
        _touched_within("accesses", F.col("change"), until).alias("accessed"),
    )


def _clock(seconds: Column) -> Column:
    """The zone-less time that :func:`epoch_seconds` counted."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _touched_ahead(steps: DataFrame, block: int, ahead: int) -> DataFrame:
    """Per user and ``block`` of seconds, the resources changed and accessed from it to ``ahead`` blocks later.

    Both lists are in order of resource and hold the distinct seconds in which each was touched.
    """
    own = F.floor(F.col("sec") / block)
    shared = steps.select("user", "kind", "resource_id", "sec", F.explode(F.sequence(own - ahead, own)).alias("block"))
    seconds = shared.groupBy("user", "block", "kind", "resource_id").agg(F.collect_set("sec").alias("seconds"))

    def touched(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("resource_id", "seconds"))))

    return seconds.groupBy("user", "block").agg(touched("change").alias("changes"), touched("access").alias("accesses"))


def _touched_within(touched: str, since: Column, until: Column) -> Column:
    """The resources of a list of :func:`_touched_ahead` that were touched between two seconds.

    It is made in the row that needs it: a busy account's lists add up to far more than its calls,
    so they are never sent between tasks.
    """
    inside = F.filter(touched, lambda r: F.exists(r.seconds, lambda s: (s >= since) & (s <= until)))
    return F.coalesce(F.transform(inside, lambda r: r.resource_id), F.array().cast("array<string>"))


def action_steps(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often each session goes from an action ``a`` straight on to ``b``: ``n``, in order of time and action.

    Equal actions within a second are counted first. Steps are then followed inside half-hour
    slots, and from a slot's last action to the first one of the next.
    """
    calls = with_session_start(logs, gap_seconds).groupBy("user", "session_start", "slot", "timestamp", "action").agg(F.count(F.lit(1)).alias("calls"))
    in_slot = Window.partitionBy("user", "slot").orderBy("timestamp", "action")
    calls = calls.withColumn("following", F.lead("action").over(in_slot))
    slots = calls.groupBy("user", "session_start", "slot").agg(F.min(F.struct("timestamp", "action")).alias("first"), F.max(F.struct("timestamp", "action")).alias("last"))
    onward = F.lead("first.action").over(Window.partitionBy("user", "session_start").orderBy("slot"))
    between = slots.select("user", "session_start", F.col("last.action").alias("a"), onward.alias("b"), F.lit(1).cast("bigint").alias("n")).where("b is not null")
    inside = F.array(
        F.struct(F.col("action").alias("a"), F.col("following").alias("b"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.col("action").alias("a"), F.col("action").alias("b"), (F.col("calls") - 1).alias("n")),
    )
    within = calls.select("user", "session_start", F.inline(inside)).where("b is not null and n > 0")
    return within.unionByName(between).groupBy("user", "session_start", "a", "b").agg(F.sum("n").alias("n"))


def unusual_action_order(steps: DataFrame, n_actions: int) -> DataFrame:
    """Scores each session by how unlikely its :func:`action_steps` are, judged by other days' sessions.

    A step has the probability ``(n(a, b) + 1) / (n(a) + n_actions)``, counted over sessions that
    began on other dates; ``n_actions`` is the number of distinct actions. ``surprise`` is the mean
    of its negative base-2 logarithms. Sessions of one action have no row. ``steps`` is read
    twice, so it should be stored.
    """
    steps = steps.withColumn("day", F.to_date("session_start"))

    # One row per day and pair of actions, however many sessions there are.
    daily = steps.groupBy("day", "a", "b").agg(F.sum("n").alias("day_n"))
    pair, source = Window.partitionBy("a", "b"), Window.partitionBy("a")
    other_pairs = F.sum("day_n").over(pair) - F.col("day_n")
    other_steps = F.sum("day_n").over(source) - F.sum("day_n").over(Window.partitionBy("a", "day"))
    chances = daily.select("day", "a", "b", ((other_pairs + 1) / (other_steps + F.lit(int(n_actions)))).alias("p"))
    text = F.concat_ws(" > ", "a", "b")
    return steps.join(chances, ["day", "a", "b"]).groupBy("user", "session_start").agg(
        F.sum("n").alias("steps"),
        (F.sum(-F.log2("p") * F.col("n")) / F.sum("n")).alias("surprise"),
        F.min(F.struct("p", text.alias("step"))).alias("rarest"),
    ).select("user", "session_start", "steps", "surprise", F.col("rarest.step").alias("rarest_step"))


def frequent_action_sequences(logs: DataFrame, longest: int = 4, least_sessions: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """Runs of 2 to ``longest`` different successive actions that at least ``least_sessions`` sessions hold.

    Returns the ``actions`` in order, their number ``steps``, and the ``sessions`` and ``users``
    that have them. Calls follow each other by second and action; an action repeated at once
    counts as one step. Calls without user, time or action are left out.

    A half-hour slot is one row, at most 1,800 seconds of distinct actions, so that a session
    without end does not fill a task. A slot borrows the steps that complete its last sequences
    from the slots after it.
    """
    second = F.date_trunc("second", "timestamp")
    calls = with_session_start(logs.where("user is not null and timestamp is not null and action is not null"), gap_seconds)
    slots = calls.groupBy("user", "session_start", "slot").agg(F.array_sort(F.collect_set(F.struct(second.alias("second"), "action"))).alias("calls"))

    session = Window.partitionBy("user", "session_start").orderBy("slot")
    slots = slots.select("user", "session_start", "slot", F.col("calls.action").alias("actions"))
    slots = slots.withColumn("earlier", F.lag(F.element_at("actions", -1)).over(session))
    changed = F.filter("actions", lambda a, i: ~a.eqNullSafe(F.when(i > 0, F.get("actions", i - 1)).otherwise(F.col("earlier"))))
    slots = slots.withColumn("steps", changed).where("size(steps) > 0")
    following = F.flatten(F.collect_list(F.slice("steps", 1, longest - 1)).over(session.rowsBetween(1, longest - 1)))
    slots = slots.withColumn("chain", F.concat("steps", F.slice(following, 1, longest - 1)))

    def slices(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size("steps")), lambda start: F.slice("chain", start, length))

    sequences = F.concat(*map(slices, range(2, longest + 1)))
    # Near a session's end the longer slices are cut short and repeat shorter ones.
    held = slots.select("user", "session_start", F.explode(F.array_distinct(sequences)).alias("actions")).where("size(actions) > 1").distinct()
    by_user = held.groupBy("actions", "user").agg(F.count(F.lit(1)).alias("sessions"))
    found = by_user.groupBy("actions").agg(F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users"))
    return found.where(F.col("sessions") >= least_sessions).select("actions", F.size("actions").alias("steps"), "sessions", "users")


def activity_shifts(logs: DataFrame, least_days: int = 7) -> DataFrame:
    """The date that best divides each user's daily numbers of calls into two levels.

    Days without calls count from a user's first day to the last day of the whole table.
    ``strength`` is the share of the squared deviations from the mean that vanishes when both
    sides are measured from their own means, each at least ``least_days`` long. Strengths within
    1e-9 tie, and the earliest date wins. Users without two such sides, or with the same number
    every day, have no row.

    Calls are counted per user and date first, so the windows see one row a day.
    """
    known = logs.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    active = known.groupBy("user", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("calls"))
    end = known.agg(F.max(F.to_date("timestamp"))).scalar()
    idle = active.groupBy("user").agg(F.min("day").alias("first")).select("user", F.explode(F.sequence("first", end)).alias("day"), F.lit(0).cast("bigint").alias("calls"))
    series = active.unionByName(idle).groupBy("user", "day").agg(F.sum("calls").alias("calls"))

    user = Window.partitionBy("user")
    before = user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sides = series.select(
        "user",
        "day",
        F.count("calls").over(before).alias("n_before"),
        F.sum("calls").over(before).alias("sum_before"),
        F.count("calls").over(user).alias("n"),
        F.sum("calls").over(user).alias("sum"),
        F.var_pop("calls").over(user).alias("variance"),
    )
    n_after = F.col("n") - F.col("n_before")
    split = sides.where((F.col("n_before") >= least_days) & (n_after >= least_days) & (F.col("variance") > 0)).select(
        "user",
        "day",
        (F.col("sum_before") / F.col("n_before")).alias("mean_before"),
        ((F.col("sum") - F.col("sum_before")) / n_after).alias("mean_after"),
        (F.col("n_before") / F.col("n") * n_after / F.col("n") / F.col("variance")).alias("weight"),
    )
    split = split.withColumn("strength", F.least(F.lit(1.0), F.col("weight") * F.pow(F.col("mean_before") - F.col("mean_after"), 2)))
    best = split.withColumn("best", F.max("strength").over(user)).where("strength >= best - 1e-9")
    first = best.groupBy("user").agg(F.min(F.struct("day", "mean_before", "mean_after", "strength")).alias("s"))
    return first.select("user", F.col("s.day").alias("shift_date"), "s.mean_before", "s.mean_after", "s.strength")
