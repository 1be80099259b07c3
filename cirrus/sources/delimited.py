"""Normalized tables as header-first delimited text.

Written: header row, fixed column order, ``True``/``False`` booleans, times as
``yyyy-MM-dd HH:mm:ss``, null as an empty cell, CR LF line ends, RFC 4180 quoting
(inner quotes doubled). Read: columns are bound by each file's own header, so files
with reordered or missing columns load correctly side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from cirrus.functions.time import parse_event_time
from cirrus.schemas import ACCESS_LOG_COLUMNS, RESOURCE_COLUMNS
from cirrus.sources.tables import stored

CELL_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_OPTIONS = {"header": "true", "lineSep": "\r\n", **CELL_OPTIONS}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Stands in, while reading, for a quoted empty cell so that it stays '' rather than null.
EMPTY_MARK = "\u0000empty\u0000"


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column rendered as the text that is stored."""
    out = []
    for name in columns:
        field = df.schema[name]
        c = F.col(name)
        if isinstance(field.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            c = F.date_format(c, TIME_FORMAT)
        elif not isinstance(field.dataType, StringType):
            c = c.cast("string")
        out.append(c.alias(name))
    return df.select(*out)


def write_table(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Writes (replacing any earlier output, creating folders) in the fixed column order."""
    as_text(df, columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_cells(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Reads delimited text as strings bound by each file's header; absent columns are null.

    A file's header is its first line that isn't blank. A light pass over the text finds these
    lines, so files with any number of further columns in any order can lie side by side; the
    data is then parsed once. A file whose header names none of the columns fails the read. Only
    an empty cell is null.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    file = F.col("_metadata.file_path").alias("file")
    opening = spark.read.text(paths).where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    opening = opening.select(F.regexp_replace("value", "^\ufeff", "").alias("line"), file, F.monotonically_increasing_id().alias("place"))
    lines = stored(opening.groupBy("file").agg(F.min_by("line", "place").alias("line")), "headers")
    commas = F.length("line") - F.length(F.replace("line", F.lit(",")))
    names = [f"_c{i}" for i in range((lines.agg(F.max(commas)).first()[0] or 0) + 1)]
    parsed = F.from_csv("line", ", ".join(f"{name} STRING" for name in names), CELL_OPTIONS)
    headers = lines.select("file", parsed.alias("h")).select("file", F.array("h.*").alias("header"))
    unknown = headers.where(~F.coalesce(F.arrays_overlap("header", F.array(*[F.lit(c) for c in columns])), F.lit(False))).first()
    if unknown:
        raise ValueError(f"no header with the expected columns in {unknown['file']}")
    # The reader drops each file's first line; columns keep the names of the schema.
    options = {"header": "true", "enforceSchema": "true", "multiLine": "true", "emptyValue": EMPTY_MARK, **CELL_OPTIONS}
    cells = spark.read.schema(StructType([StructField(name, StringType()) for name in names])).options(**options).csv(paths)
    # One header row per file: adaptive execution broadcasts it from its measured size.
    bound = cells.select(F.array(*names).alias("cells"), file).join(headers, "file")

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))
        return F.when(value == EMPTY_MARK, F.lit("")).otherwise(value)

    return bound.select(*[cell(c).alias(c) for c in columns])


def flag(c: Column) -> Column:
    """'true' / 'false' in any case; anything else is null."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def read_resources(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stored resources, typed: three flags and the port."""
    cells = read_cells(spark, paths, RESOURCE_COLUMNS)
    return cells.select(
        "resource_id",
        "resource_type",
        flag(F.col("public_access")).alias("public_access"),
        F.col("port_open").try_cast("int").alias("port_open"),
        "iam_role",
        flag(F.col("encryption")).alias("encryption"),
        flag(F.col("monitoring_enabled")).alias("monitoring_enabled"),
    )


def read_access_logs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stored access logs with the time typed; other columns stay text."""
    cells = read_cells(spark, paths, ACCESS_LOG_COLUMNS)
    return cells.select(parse_event_time(F.col("timestamp")).alias("timestamp"), *ACCESS_LOG_COLUMNS[1:])


def stored_lines(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The stored data rows, read back by header and rendered as one delimited line each."""
    cells = read_cells(spark, paths, columns)
    return cells.select(F.to_csv(F.struct(*columns), CELL_OPTIONS).alias("row_text"))
