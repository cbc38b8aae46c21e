"""Every job with a DuckDB statement returns the same rows as that statement."""


import duckdb
import pytest

from tests.helpers import TABLES, bag, job
from urbanlens.plans.reference_sql import all_reference_sql

STATEMENTS = all_reference_sql()


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": _duck(small_dir), "odd": _duck(odd_dir)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, connections, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    df = job(name)(spark, folder)
    rel = connections[which].sql(STATEMENTS[name])
    assert df.columns == rel.columns
    assert bag(df.collect()) == bag(rel.fetchall())
