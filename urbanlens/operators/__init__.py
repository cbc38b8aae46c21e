"""Reusable DataFrame operators: grouping, statistics, reshaping, validation, de-duplication."""
