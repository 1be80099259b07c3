"""Helpers the corpus operators share: whole-text functions, row keys and staged tables.

Documents are rows with at least ``doc_id`` (bigint) and ``text`` (string). Other columns are
never read by name, so they may carry any name. A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
import gc
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources.tables import fresh_path

# Characters handed to a text function at once; one longer text still comes whole.
BLOCK_CHARS = 1_000_000

ROW_KEY = "_row_key"

# What this worker process holds for the module that last used it.
_held: dict = {}


def give_back_memory() -> None:
    """Returns freed memory to the system: Spark reuses worker processes, and allocators keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def held(module: str, key: str | None = None, make: Callable[[], object] | None = None) -> object:
    """A large object that a worker keeps between tasks, until another module's turn."""
    if _held.get("module") != module:
        _held.clear()
        _held["module"] = module
    if make and _held.get("key") != key:
        _held.update(key=key, value=make())
    return _held.get("value")


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Cuts a list of texts into runs of at most ``limit`` characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def text_function(returns: str, function: Callable[..., pd.DataFrame | pd.Series], beside: int = 0) -> Callable[..., Column]:
    """A vectorized column function that sees whole texts (null as ``""``) in bounded blocks.

    ``function`` turns a list of texts into one result per text: a data frame for a struct
    type, else a series. It also gets the values of ``beside`` further columns as lists.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held(function.__module__)
        give_back_memory()
        for batch in batches:
            texts, *others = [column.tolist() for column in (batch if beside else (batch,))]
            start = 0
            for block in blocks(texts):
                stop = start + len(block)
                yield function(block, *[values[start:stop] for values in others])
                start = stop
        give_back_memory()

    run.__annotations__ = {
        "batches": Iterator[tuple[pd.Series, ...]] if beside else Iterator[pd.Series],
        "return": Iterator[pd.DataFrame] if returns.startswith("struct<") else Iterator[pd.Series],
    }
    udf = F.pandas_udf(run, returns)
    return lambda text, *others: udf(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), *others)


class Numbers(dict):
    """Numbers things in order of first sight; ``new`` lists those not yet looked after."""

    def __init__(self, start: int = 0):
        super().__init__()
        self.start, self.new = start, []

    def __missing__(self, thing) -> int:
        number = self[thing] = self.start + len(self)
        self.new.append(thing)
        return number

    def of(self, lists: list[list]) -> np.ndarray:
        """The numbers of all things in all lists, in one array."""
        return np.fromiter(map(self.__getitem__, itertools.chain.from_iterable(lists)), np.int64, sum(map(len, lists)))


def row_key() -> Column:
    """Names a document row by id and content; only rows repeated in both share a key."""
    return F.concat_ws(":", F.xxhash64("text").cast("string"), F.col("doc_id").cast("string"))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keys[ROW_KEY]``, repeated rows once."""
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias(ROW_KEY))
    return keyed.join(keys, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select("row.*")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared work folder once and reads it back.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
