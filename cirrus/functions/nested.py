"""Access to nested fields of raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_field(path: str, default: str | None = None) -> Column:
    """Value at a dotted path such as ``userIdentity.userName``, or ``default``.

    A missing or null step anywhere on the path gives null, which ``coalesce`` replaces by
    the default. Present values, including ``''``, are returned as they are.
    """
    c = F.col(path)
    return c if default is None else F.coalesce(c, F.lit(default))


def first_element_field(array_path: str, field: str) -> Column:
    """Field of the first element of an array, null when the array is null or empty.

    ``get`` returns null past the end, where ``arr[0]`` would fail under ANSI mode.
    """
    return F.get(F.col(array_path), 0).getField(field)


def non_empty(c: Column) -> Column:
    """True when the value is neither null nor the empty string (never null itself).

    Written as two plain comparisons so that Parquet scans receive it as pushed filters.
    """
    return c.isNotNull() & (c != "")
