"""Series statistics: five-number summaries, outlier fences, correlation, fits.

Scalars that apply to every row of a series (quartile fences, column
totals) are computed once as a scalar subquery (``DataFrame.scalar``) and
folded into the row expression.  That replaces both a driver round trip and
a join against a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPECTED = "expected"
UNEXPECTED = "unexpected"

FIVE_NUMBER_NAMES = (
    "min_num_complaints",
    "quartile_1_num_complaints",
    "median_num_complaints",
    "quartile_3_num_complaints",
    "max_num_complaints",
)


def _varies(x: str, y: str) -> Column:
    """Does ``x`` take more than one value over the pairs without nulls?

    Sums of squares cannot tell: merging those of several partitions leaves a
    tiny non-zero variance even for a constant.
    """
    paired = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(x))
    return F.min(paired) < F.max(paired)


def pearson_expr(x: str, y: str) -> Column:
    """Pearson's r; null for a constant side or fewer than two pairs."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when(_varies(x, y) & _varies(y, x), F.try_divide(sxy, F.sqrt(sxx * syy)))


def five_number_exprs(col: str) -> list[Column]:
    """Min, exact interpolated quartiles and max of a numeric column."""
    q = F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.min(F.col(col)).cast("double").alias(FIVE_NUMBER_NAMES[0]),
        q.getItem(0).alias(FIVE_NUMBER_NAMES[1]),
        q.getItem(1).alias(FIVE_NUMBER_NAMES[2]),
        q.getItem(2).alias(FIVE_NUMBER_NAMES[3]),
        F.max(F.col(col)).cast("double").alias(FIVE_NUMBER_NAMES[4]),
    ]


def five_number_summary(df: DataFrame, col: str) -> DataFrame:
    """One row: min, quartiles, median, max and mean of ``col``."""
    return df.agg(*five_number_exprs(col), F.avg(F.col(col)).alias("mean"))


def tukey_fences(series: DataFrame, col: str, k: float = 1.5) -> tuple[Column, Column]:
    """Scalar columns (lo, hi) = (Q1 - k IQR, Q3 + k IQR) over ``series``.

    Exact percentiles keep one map entry per distinct value, which is small
    here because the series is already one row per day or group.
    """
    quartiles = series.select(
        F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    ).scalar()
    q1 = quartiles.getItem(0)
    q3 = quartiles.getItem(1)
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def flag_outliers(df: DataFrame, col: str, baseline: DataFrame, k: float = 1.5,
                  name: str = "status") -> DataFrame:
    """``unexpected`` when ``col`` lies strictly outside the baseline's fences."""
    lo, hi = tukey_fences(baseline, col, k)
    value = F.col(col).cast("double")
    status = F.when((value < lo) | (value > hi), F.lit(UNEXPECTED)).otherwise(F.lit(EXPECTED))
    return df.withColumn(name, status)


def quantile_with_zeros(positive: Column, size: int, q: float) -> Column:
    """Exact interpolated quantile of ``size`` numbers, of which ``positive`` holds the non-zero ones in ascending order.

    None may be negative; the zeros need not be written out.
    """
    at = q * (size - 1)
    low = int(at)
    zeros = F.lit(size) - F.size(positive)

    def number(place: int) -> Column:
        # get() is null before the start of the array, where the zeros stand.
        return F.coalesce(F.get(positive, F.lit(place) - zeros), F.lit(0)).cast("double")

    return number(low) + (at - low) * (number(min(low + 1, size - 1)) - number(low))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(pearson_expr(x, y).alias("correlation"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x, and the number of rows used.

    Slope and intercept are null when ``x`` is constant.
    """
    pair = F.col(y).cast("double"), F.col(x).cast("double")
    return df.agg(
        F.when(_varies(x, y), F.regr_slope(*pair)).alias("slope"),
        F.when(_varies(x, y), F.regr_intercept(*pair)).alias("intercept"),
        F.count(F.lit(1)).alias("rows"),
    )


def series_report(series: DataFrame, col: str, correlations: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """A (statistic, value) table for a study.

    The five-number summary describes ``series`` before any join; each entry
    of ``correlations`` is (statistic name, joined rows, x, y) and adds
    Pearson's r over those rows.
    """
    row = series.agg(*five_number_exprs(col))
    names = list(FIVE_NUMBER_NAMES)
    for stat, joined, x, y in correlations:
        row = row.withColumn(stat, joined.select(pearson_expr(x, y)).scalar())
        names.append(stat)
    stack_args = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stack_args}) as (statistic, value)")
