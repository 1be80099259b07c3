"""Raw JSON documents: activity files holding a ``Records`` array, and inventory files
holding ``S3Buckets``, ``EC2Instances`` and ``IAMRoles`` arrays.

Reading happens in two steps. The envelope is read with ``FAILFAST`` and its arrays
declared as arrays of raw JSON text, so a syntactically corrupt document stops the job
instead of silently yielding zero rows. Each element is then typed on its own with
``from_json``; a field of the wrong JSON type becomes null while its siblings survive.
``from_json`` alone would keep the JSON text of a number or object found where a string
is declared, so string text that looks like such a value is checked against the
element's variant form.

Multi-line documents cannot be split, so parallelism comes from the number of files;
line-delimited layouts (one document or one record per line) split freely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cirrus.schemas import ACTIVITY_RECORD_DDL, BUCKET_DDL, INSTANCE_DDL, ROLE_DDL, struct_of

DOCUMENT_PER_FILE = "document_per_file"
DOCUMENT_PER_LINE = "document_per_line"
RECORD_PER_LINE = "record_per_line"

# A pattern, as a failed cast of each text to a number costs more than parsing the record.
NUMBER_TEXT = r"^[-+]?(\d+(\.\d*)?([eE][-+]?\d+)?|(?i:nan|inf|infinity))$"

INVENTORY_SECTIONS = {"S3Buckets": ("S3", BUCKET_DDL), "EC2Instances": ("EC2", INSTANCE_DDL), "IAMRoles": ("IAM", ROLE_DDL)}


def _looks_non_string(text: Column) -> Column:
    """True when ``from_json`` text could stem from a number, boolean, object or array."""
    return (
        text.rlike(NUMBER_TEXT)
        | text.isin("true", "false")
        | text.startswith("{")
        | text.startswith("[")
    )


def _strict(parsed: Column, root: Callable[[], Column], path: str, dtype: DataType) -> Column:
    """``parsed`` with every string field nulled unless the JSON value there is a string.

    The variant form of the record is only consulted for text that looks like a
    non-string value, so clean records cost one cheap test per string field.
    """
    if isinstance(dtype, StringType):
        wrong = _looks_non_string(parsed) & (
            F.schema_of_variant(F.try_variant_get(root(), path, "variant")) != "STRING"
        )
        return F.when(wrong, F.lit(None).cast("string")).otherwise(parsed)
    if isinstance(dtype, StructType):
        fields = [
            _strict(parsed.getField(f.name), root, f"{path}['{f.name}']", f.dataType).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(parsed.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType) and _has_strings(dtype.elementType):

        def element(e: Column, i: Column) -> Column:
            def item() -> Column:
                return F.get(F.try_variant_get(root(), path, "array<variant>"), i)

            return _strict(e, item, "$", dtype.elementType)

        return F.transform(parsed, element)
    return parsed


def _has_strings(dtype: DataType) -> bool:
    if isinstance(dtype, StringType):
        return True
    if isinstance(dtype, StructType):
        return any(_has_strings(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_strings(dtype.elementType)
    return False


def typed_elements(df: DataFrame, text_col: str, ddl: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each JSON object in ``text_col`` typed by ``ddl`` (see module doc), flattened, with
    the ``keep`` columns in front. The object is parsed once, in its own projection, so
    that field checks never repeat the parse."""
    schema = struct_of(ddl)
    parsed = df.select(*keep, F.col(text_col).alias("_text"), F.from_json(F.col(text_col), schema).alias("_parsed"))
    typed = _strict(F.col("_parsed"), lambda: F.parse_json(F.col("_text")), "$", schema)
    return parsed.select(*keep, typed.alias("_typed")).select(*keep, "_typed.*")


def _envelope(spark: SparkSession, paths: str | Sequence[str], ddl: str, multi_line: bool) -> DataFrame:
    reader = spark.read.schema(ddl).option("mode", "FAILFAST").option("multiLine", str(multi_line).lower())
    return reader.json(paths if isinstance(paths, str) else list(paths))


def read_activity_records(
    spark: SparkSession, paths: str | Sequence[str], layout: str = DOCUMENT_PER_FILE
) -> DataFrame:
    """One row per activity record with the declared nested schema.

    ``layout`` is one of ``document_per_file`` (each file one JSON document),
    ``document_per_line`` (one document per line) or ``record_per_line``.
    A document without records gives no rows.
    """
    if layout == RECORD_PER_LINE:
        lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
        # parse_json fails on malformed text, so a corrupt line stops the read.
        texts = lines.filter((F.trim("value") != "") & F.parse_json("value").isNotNull()).select(
            F.col("value").alias("record")
        )
    else:
        docs = _envelope(spark, paths, "Records ARRAY<STRING>", layout == DOCUMENT_PER_FILE)
        texts = docs.select(F.explode("Records").alias("record"))
    return typed_elements(texts, "record", ACTIVITY_RECORD_DDL)


def read_inventory_sections(
    spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True
) -> dict[str, DataFrame]:
    """Bucket, instance and role rows (keys 'S3', 'EC2', 'IAM'), each with the
    document's ``snapshot_at`` (null unless it starts with a date). A missing, null or empty section gives no rows."""
    envelope_ddl = "snapshot_at STRING, " + ", ".join(f"{name} ARRAY<STRING>" for name in INVENTORY_SECTIONS)
    docs = _envelope(spark, paths, envelope_ddl, multi_line)
    taken_at = F.when(F.col("snapshot_at").rlike(r"^\d{4}-\d\d-\d\d"), F.col("snapshot_at").try_cast("timestamp"))
    docs = docs.withColumn("snapshot_at", taken_at)
    out = {}
    for name, (kind, ddl) in INVENTORY_SECTIONS.items():
        rows = docs.select("snapshot_at", F.explode(name).alias("element"))
        typed = typed_elements(rows, "element", ddl, keep=["snapshot_at"])
        out[kind] = typed.select(*[c for c in typed.columns if c != "snapshot_at"], "snapshot_at")
    return out
