"""Column expressions: stripping, base types, dates and time buckets."""

from urbanlens.functions.dates import read_compact_date, read_date, wallclock_seconds
from urbanlens.functions.text import blank_if_null, collapse_whitespace, strip, strip_upper
from urbanlens.functions.types import base_type, read_integer, read_number

__all__ = [
    "base_type", "blank_if_null", "collapse_whitespace", "read_compact_date", "read_date",
    "read_integer", "read_number", "strip", "strip_upper", "wallclock_seconds",
]
