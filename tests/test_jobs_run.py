"""Every job runs over the tables with nulls, repeated rows and short rows."""

import inspect

import pytest

from tests.helpers import PLAN_MODULES


def _jobs():
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) >= 85


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
