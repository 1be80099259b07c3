"""Column expressions shared by the operators: text cleaning, time parsing, nested access."""

from cirrus.functions.nested import nested_field, non_empty
from cirrus.functions.text import strip_blank
from cirrus.functions.time import epoch_seconds, parse_event_time

__all__ = ["epoch_seconds", "nested_field", "non_empty", "parse_event_time", "strip_blank"]
