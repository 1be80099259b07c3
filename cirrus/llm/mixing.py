"""Mixing sources to target weights along a low-discrepancy schedule.

Every slot of the mixture takes the next golden-ratio point in [0, 1); the cumulative weights
say which source it falls to. Such points fill every interval evenly, so any stretch of the
mixture holds the sources in about their target shares. Each source's documents are put in
random order, joined end to end and cut into blocks of equally many words; the source's n-th
slot takes its n-th block. Running positions are summed in two levels, within chunks and over
chunks, so that one large source is spread over many tasks. Built-in functions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.llm.texts import ROW_KEY, row_key, staged

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# 2^20 steps at once, so that products stay small and exact enough for any slot.
GOLDEN_LEAP = GOLDEN * (1 << 20) % 1

# Documents or slots whose running position one task sums up.
CHUNK_ROWS = 4096


class Mixture(NamedTuple):
    """``documents``: one row per document with what the mixture takes from it.

    ``schedule``: one row per piece of a document in a slot, ``slot`` giving the order.
    """

    documents: DataFrame
    schedule: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order,
    null last, have ``weights`` in turn and divide ``share`` times all words by weight. None
    gets over ``most`` times its size; what exceeds that is divided again among the others.
    """
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(in_order, F.lit(len(weights))) + 1)
    sized = sizes.withColumn("lane", in_order).withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in order of limit / weight. Fixing ever more of them at their
    # limit, the words per weight left for the others are largest where the division is settled.
    everyone = Window.partitionBy()
    fixed = Window.orderBy(F.col("limit") / F.col("weight"), "lane").rowsBetween(Window.unboundedPreceding, -1)
    left_words = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(fixed), F.lit(0.0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fixed), F.lit(0.0))
    level = sized.withColumn("level", left_words / left_weight).withColumn("level", F.max("level").over(everyone))
    return level.select("source", "source_size", "lane", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _running(df: DataFrame, chunk: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the same lane; chunks must follow ``order``."""
    df = df.withColumn("_chunk", chunk)
    totals = df.groupBy("lane", "_chunk").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("lane").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("lane", "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("lane", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(before, ["lane", "_chunk"]).withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_chunk", "_before")


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot``, ``lane`` and ``rank`` (from 0, within the lane) of the whole schedule."""
    spark = sources.sparkSession
    # Golden-ratio points leave no gap of 3 / n among n, so three slots ensure one for each source.
    wanted = sources.where("target >= 0.5").withColumn("slots", F.greatest(F.lit(3), F.ceil(F.col("target") / block_words)))
    n, lanes = wanted.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    upto = F.sum("slots").over(Window.orderBy("lane"))
    shares = wanted.select("lane", ((upto - F.col("slots")) / F.lit(max(n, 1))).alias("low"), (upto / F.lit(max(n, 1))).alias("high"))
    # Cells of a grid over [0, 1) turn the search for a point's interval into an equality join.
    grid = 2 * max(lanes, 1) + 62
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * grid), F.floor(F.col("high") * grid))))
    leaps, rest = F.shiftright("slot", 20), F.col("slot").bitwiseAND(F.lit((1 << 20) - 1))
    turn = leaps * F.lit(GOLDEN_LEAP) + rest * F.lit(GOLDEN)
    points = spark.range(n).select(F.col("id").alias("slot")).withColumn("point", turn - F.floor(turn))
    placed = points.withColumn("cell", F.floor(F.col("point") * grid)).join(cells, "cell").where("point >= low and point < high")
    ranked = placed.select("slot", "lane", F.lit(1).alias("one"))
    return _running(ranked, F.floor(F.col("slot") / (16 * CHUNK_ROWS)), ["slot"], "one", "rank").drop("one")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 256, seed: int = 0
) -> Mixture:
    """Mixes documents by ``source``; see :func:`source_targets` for the words each source gives.

    ``documents`` has ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words in the mixture, repeats counted) and the row key. ``schedule`` has ``slot``,
    ``source``, ``doc_id``, ``first_word``, ``n_words`` and the row key. Each source's taken words
    are its target rounded, unless that is under one. A source wanted more than once starts over
    when all its documents are taken, so no document gives over ``most`` (rounded up) times its
    size. Null and wordless texts give nothing. The same rows and seed give the same mixture.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = staged(docs.select("doc_id", "source", size.alias("size"), order.alias("shuffled"), row_key().alias(ROW_KEY)), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(source_targets(sizes, weights, share, most), "sources")
    slots = staged(_slots(sources, block_words), "slots")

    blocks = slots.groupBy("lane").agg(F.count(F.lit(1)).alias("n_slots"))
    take = F.round("target").cast("long")
    plan = sources.join(blocks, "lane", "left").withColumn("take", take).withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("take") / F.col("n_slots"))))
    plan = plan.withColumnRenamed("source", "_source")
    laned = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    n_chunks = 1 + sized.count() // CHUNK_ROWS
    part = F.floor((F.shiftright("shuffled", 32) + F.lit(1 << 31)) * F.lit(n_chunks) / F.lit(1 << 32))
    stream = staged(_running(laned, part, ["shuffled", ROW_KEY, "size"], "size", "start"), "stream")

    copies = F.explode(F.sequence(F.lit(0), F.ceil(F.col("take") / F.col("source_size")) - 1))
    spans = stream.where("size > 0 and take > 0").withColumn("copy", copies).withColumn("from", F.col("start") + F.col("copy") * F.col("source_size"))
    spans = spans.withColumn("to", F.least(F.col("from") + F.col("size"), "take")).where("from < to")
    pieces = spans.withColumn("rank", F.explode(F.sequence(F.expr("`from` div block"), F.expr("(`to` - 1) div block"))))
    first = F.greatest("from", F.col("rank") * F.col("block"))
    last = F.least("to", (F.col("rank") + 1) * F.col("block"))
    pieces = pieces.select("lane", "rank", "source", "doc_id", ROW_KEY, "start", (first - F.col("from")).alias("first_word"), (last - first).alias("n_words"))
    schedule = slots.join(pieces, ["lane", "rank"])

    # Documents with words are told apart by where they start in their source's stream.
    taken = schedule.groupBy("lane", "start").agg(F.sum("n_words").alias("taken"))
    amount = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    documents = stream.join(taken, ["lane", "start"], "left").select("doc_id", "source", "size", "source_size", "target", amount.alias("taken"), ROW_KEY)
    return Mixture(documents, schedule.select("slot", "source", "doc_id", "first_word", "n_words", ROW_KEY))


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The documents of the mixture, whole: each as often as its words are taken, rounded.

    Within each output partition, documents stand in the order of the schedule.
    """
    times = mixture.documents.where("taken > 0").groupBy(ROW_KEY).agg((F.sum("taken") / F.sum("size")).alias("_times"))
    # Each copy stands where its first word does.
    slots = mixture.schedule.where("first_word = 0").groupBy(ROW_KEY).agg(F.array_sort(F.collect_list("slot")).alias("_slots"))
    plan = times.join(slots, ROW_KEY).where("_times >= 0.5")
    slots_of = F.slice("_slots", F.lit(1), F.round("_times").cast("int"))
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias(ROW_KEY))
    return keyed.join(plan, ROW_KEY).select("row", F.explode(slots_of).alias("slot")).sortWithinPartitions("slot").select("row.*")
