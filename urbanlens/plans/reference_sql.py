"""DuckDB statements stating what each job returns, for tests.

Each ``sql/<job>.sql`` file is one SELECT over the stored tables, registered
as views under their table names.  The statements are written from the
job's definition independently of the Spark code, so a test that runs both
and compares the rows checks the Spark plan against a second reading.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("urbanlens.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("urbanlens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
