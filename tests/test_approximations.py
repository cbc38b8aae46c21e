"""Approximate profiles stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from urbanlens.functions.text import strip
from urbanlens.plans import distributions as D
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.tables import read_requests


def test_distinct_counts_within_five_percent(spark, mid_dir):
    requests = read_requests(spark, mid_dir)
    approx = {r["column_name"]: r["distinct_values"] for r in D.distinct_counts_approx(requests).collect()}
    exact = requests.select(*[F.countDistinct(strip(c)).alias(c) for c in REQUEST_COLUMNS]).first().asDict()
    assert set(approx) == set(REQUEST_COLUMNS)
    for c in REQUEST_COLUMNS:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c


def test_quantiles_within_one_percent_of_rank(spark, mid_dir):
    requests = read_requests(spark, mid_dir)
    approx = {r["agency"]: r for r in D.closing_days_quantiles(requests).collect()}
    days = D.closing_days_per_request(requests.select("unique_key", "created_date", "closed_date", "agency"))
    keyed = requests.select(strip("agency").alias("agency"),
                            D.TB.closing_days("created_date", "closed_date").alias("days")).toPandas()
    assert days.count() == requests.count()
    for agency, group in keyed.groupby("agency"):
        values = sorted(group["days"])
        rows = len(values)
        got = approx[agency]
        assert got["rows"] == rows
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = q * rows
            ranks = [i for i, v in enumerate(values, start=1) if v == got[name]]
            assert ranks, (agency, name)
            tolerance = max(1.0, 0.01 * rows)
            assert min(abs(r - target) for r in ranks) <= tolerance + 1, (agency, name)
