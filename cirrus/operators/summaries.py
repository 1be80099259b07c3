"""Small daily summaries of activity that merge into those of any range of days.

A day is read once. Later questions about a week or a year read one sketch for each day, or for
each user and day, instead of the activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions.time import epoch_seconds

# Addresses that a day's sketch follows, and the share of all calls that a count may be off by.
SOURCES_TRACKED = 10_000
SOURCE_ERROR = 3.5 / SOURCES_TRACKED


def source_sketches(logs: DataFrame, tracked: int = SOURCES_TRACKED) -> DataFrame:
    """One row per ``date`` with the number of ``calls`` and a ``sketch`` of their source addresses."""
    known = logs.where("timestamp is not null and ip_address is not null")
    sketch = F.call_function("approx_top_k_accumulate", "ip_address", F.lit(tracked))
    return known.groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("calls"), sketch.alias("sketch"))


def top_sources(sketches: DataFrame, top: int = 100, tracked: int = SOURCES_TRACKED) -> DataFrame:
    """The source addresses with most calls over all days of ``sketches``, and their ``share`` of the calls.

    ``calls`` is exact while a day has fewer than three quarters of ``tracked`` addresses, and so
    have all days together. Beyond that it is off by at most ``3.5 / tracked`` of all calls.
    """
    # Without any day there is nothing to combine, which only a grouping allows.
    merged = sketches.groupBy(F.lit(True)).agg(F.sum("calls").alias("total"), F.call_function("approx_top_k_combine", "sketch", F.lit(tracked)).alias("sketch"))
    listed = merged.select("total", F.explode(F.call_function("approx_top_k_estimate", "sketch", F.lit(top))).alias("s"))
    return listed.select(F.col("s.item").alias("ip_address"), F.col("s.count").alias("calls"), (F.col("s.count") / F.col("total")).alias("share"))


def call_gap_sketches(logs: DataFrame) -> DataFrame:
    """One row per ``user`` and ``date`` with a ``sketch`` of the seconds between successive calls.

    Calls within one second count once, so a user's day has 86,400 rows at most. A day's first
    call has no gap; days without a gap have no row.
    """
    seconds = logs.where("user is not null and timestamp is not null").select("user", F.to_date("timestamp").alias("date"), epoch_seconds(F.col("timestamp")).alias("sec")).distinct()
    gap = F.col("sec") - F.lag("sec").over(Window.partitionBy("user", "date").orderBy("sec"))
    return seconds.withColumn("gap", gap).where("gap is not null").groupBy("user", "date").agg(F.kll_sketch_agg_bigint("gap").alias("sketch"))


def call_gap_quantiles(sketches: DataFrame) -> DataFrame:
    """How regularly each user calls: quantiles of the ``gaps`` over all days of ``sketches``.

    Scripts show by gaps that hardly differ. A quantile's rank is off by less than 2% of the gaps
    in 99 of 100 cases, and not at all for users with few gaps.
    """
    merged = sketches.groupBy("user").agg(F.count(F.lit(1)).alias("days"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in (("median", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("user", "days", F.kll_sketch_get_n_bigint("sketch").alias("gaps"), *quantiles)
