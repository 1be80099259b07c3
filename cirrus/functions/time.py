"""Event-time parsing and time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended form: date, 'T' or one space, clock time, optional 1-9 digit fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
EXTENDED_TIME = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
# Compact form: YYYYMMDDTHHMMSS with an optional 'Z'.
COMPACT_TIME = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z?\z"

EPOCH = "1970-01-01 00:00:00"


def parse_event_time(c: Column) -> Column:
    """Parses event-time text into a ``timestamp_ntz`` in whole seconds.

    The written date and clock time are kept: a fraction is dropped, not rounded, and an
    offset is ignored, not applied. Any other shape, an impossible date or time, ``''`` and
    null give null. A shape check picks the digits, which are reassembled as
    ``yyyy-MM-dd HH:mm:ss`` and cast, so the calendar check is Spark's own.
    """
    extended = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    compact = F.concat_ws(
        "",
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2), F.lit(" "),
        F.substring(c, 10, 2), F.lit(":"), F.substring(c, 12, 2), F.lit(":"), F.substring(c, 14, 2),
    )
    canonical = F.when(c.rlike(EXTENDED_TIME), extended).when(c.rlike(COMPACT_TIME), compact)
    return canonical.try_cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, as a long."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)
