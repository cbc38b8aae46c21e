"""Table readers, raw extract parsing and report writers."""
from urbanlens.sources.side_tables import (
    known_zips, parse_collisions, parse_income, parse_weather, value_list_entries,
)
from urbanlens.sources.tables import read_requests, read_table

__all__ = [
    "known_zips", "parse_collisions", "parse_income",
    "parse_weather", "read_requests", "read_table", "value_list_entries",
]
