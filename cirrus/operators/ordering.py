"""Numbering rows within groups without funnelling a group through one task.

``row_number`` over ``Window.partitionBy(group)`` sorts each group inside a single task,
so one report holding a third of all findings would run on one core. Here the rows are
instead sorted globally with range partitioning, which cuts even a single group into
many sampled key ranges. Each task then knows its rows' places inside the task; the
small table of per-(task, group) counts gives every task its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.sources.tables import work_root


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Adds ``name`` = 1, 2, ... within each group, in ``order_by`` order, without gaps.

    Rows equal in every ordering key take consecutive positions in an arbitrary order.
    The cost is one range-partitioned sort of the data, one checkpoint of the sorted rows
    and one join with a table of at most (groups + tasks) rows.
    """
    group_cols = list(group_cols)
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_by)
    work_root(df.sparkSession)
    # Task ids and row ids must be identical for both uses below, whatever adaptive
    # execution does to each read and whichever executor is lost, so the tagged rows are
    # checkpointed to the shared work folder once and read from there.
    placed = (
        df.orderBy(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = placed.groupBy("_task", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    offsets = offsets.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_task").alias("_o_task"), "_first", "_offset"
    )
    cond = [F.col("_task") == F.col("_o_task")] + [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    joined = placed.join(offsets, reduce(lambda a, b: a & b, cond))
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
