"""Writing the analyses as text reports, one folder per report.

Distributions are written as tab-separated lines in their ranking order,
study rows as comma-separated lines in key order (days as ``yyyyMMdd``),
study summaries as ``name: value`` lines with two decimals, and the request
tables of the ingest jobs as Parquet.  Reports that are small by construction
(one row per category, day or statistic) are written as a single ordered
file; everything else is written in parallel.

Run from the command line::

    python -m urbanlens.plans.reports <data_dir> <out_dir> [report ...]
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanlens.operators.validate import label_marginals, label_summary
from urbanlens.plans import distributions as D
from urbanlens.plans import ingest as I
from urbanlens.plans import profiles as P
from urbanlens.plans import studies as S
from urbanlens.sources import tables
from urbanlens.sources.writers import write_details, write_report, write_summary

TAB = "\t"
COMMA = ","


@dataclass(frozen=True)
class Report:
    job: Callable[[SparkSession, str], DataFrame]
    kind: str = "lines"
    sep: str = TAB


def _days_as_text(df: DataFrame) -> DataFrame:
    """Dates as ``yyyyMMdd`` text, every other column unchanged."""
    return df.select(*[F.date_format(F.col(f.name), "yyyyMMdd").alias(f.name)
                       if isinstance(f.dataType, T.DateType) else F.col(f.name) for f in df.schema.fields])


REPORTS: dict[str, Report] = {
    "requests_by_type": Report(D.requests_by_type),
    "requests_by_year": Report(D.requests_by_year),
    "requests_by_year_type": Report(D.requests_by_year_type),
    "requests_by_hour": Report(D.requests_by_hour),
    "requests_by_hour_type": Report(D.requests_by_hour_type),
    "requests_by_weekday": Report(D.requests_by_weekday),
    "requests_by_weekday_type": Report(D.requests_by_weekday_type),
    "requests_by_weekday_hour": Report(D.requests_by_weekday_hour, sep=COMMA),
    "requests_by_status": Report(D.requests_by_status),
    "requests_by_location_type": Report(D.requests_by_location_type),
    "requests_by_borough": Report(D.requests_by_borough),
    "requests_by_type_location": Report(D.requests_by_type_location),
    "requests_by_type_city": Report(D.requests_by_type_city),
    "closing_days_histogram": Report(D.closing_days_histogram),
    "closing_days_by_agency": Report(D.closing_days_by_agency),
    "closing_days_by_type": Report(D.closing_days_by_type),
    "closing_days_by_city": Report(D.closing_days_by_city),
    "closing_days_by_borough": Report(D.closing_days_by_borough),
    "closing_days_by_agency_closed_only": Report(D.closing_days_by_agency_closed_only),
    "daily_zip_hotspots": Report(D.daily_zip_hotspots),
    "column_value_counts": Report(D.column_value_counts),
    "column_value_counts_by_name": Report(D.column_value_counts_by_name),
    "heating_vs_temperature": Report(S.heating_vs_temperature, sep=COMMA),
    "heating_vs_temperature_summary": Report(S.heating_vs_temperature_summary, kind="summary"),
    "vehicle_noise_vs_collisions_by_zip": Report(S.vehicle_noise_vs_collisions_by_zip, sep=COMMA),
    "vehicle_noise_vs_collisions_by_zip_summary": Report(S.vehicle_noise_vs_collisions_by_zip_summary, kind="summary"),
    "homeless_vs_income": Report(S.homeless_vs_income, sep=COMMA),
    "homeless_vs_income_summary": Report(S.homeless_vs_income_summary, kind="summary"),
    "homeless_assistance_vs_income": Report(S.homeless_assistance_vs_income, sep=COMMA),
    "homeless_assistance_vs_income_summary": Report(S.homeless_assistance_vs_income_summary, kind="summary"),
    "homeless_encampment_vs_income": Report(S.homeless_encampment_vs_income, sep=COMMA),
    "homeless_encampment_vs_income_summary": Report(S.homeless_encampment_vs_income_summary, kind="summary"),
    "residential_noise_vs_collisions": Report(S.residential_noise_vs_collisions, sep=COMMA),
    "residential_noise_vs_collisions_summary": Report(S.residential_noise_vs_collisions_summary, kind="summary"),
    "street_noise_vs_collisions": Report(S.street_noise_vs_collisions, sep=COMMA),
    "street_noise_vs_collisions_summary": Report(S.street_noise_vs_collisions_summary, kind="summary"),
    "vehicle_noise_vs_collisions": Report(S.vehicle_noise_vs_collisions, sep=COMMA),
    "vehicle_noise_vs_collisions_summary": Report(S.vehicle_noise_vs_collisions_summary, kind="summary"),
    "borough_residential_noise_vs_collisions": Report(S.borough_residential_noise_vs_collisions, sep=COMMA),
    "borough_residential_noise_vs_collisions_summary": Report(S.borough_residential_noise_vs_collisions_summary, kind="summary"),
    "borough_street_noise_vs_collisions": Report(S.borough_street_noise_vs_collisions, sep=COMMA),
    "borough_street_noise_vs_collisions_summary": Report(S.borough_street_noise_vs_collisions_summary, kind="summary"),
    "borough_vehicle_noise_vs_collisions": Report(S.borough_vehicle_noise_vs_collisions, sep=COMMA),
    "borough_vehicle_noise_vs_collisions_summary": Report(S.borough_vehicle_noise_vs_collisions_summary, kind="summary"),
    "noise_and_collisions_by_borough": Report(S.noise_and_collisions_by_borough, sep=COMMA),
    "merge_request_extracts": Report(I.merge_request_extracts, kind="table"),
    "upsert_request_state": Report(I.upsert_request_state, kind="table"),
}

# Reports whose size grows with the data are written in parallel, not as one file.
PARALLEL = {"requests_by_type_city", "column_value_counts", "column_value_counts_by_name",
            "vehicle_noise_vs_collisions_by_zip", "merge_request_extracts", "upsert_request_state"}


def write_one(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> str:
    report = REPORTS[name]
    path = f"{out_dir.rstrip('/')}/{name}"
    df = report.job(spark, data_dir)
    if report.kind == "summary":
        write_summary(df, path)
    elif report.kind == "table":
        df.write.mode("overwrite").parquet(path)
    else:
        write_report(_days_as_text(df), path, sep=report.sep, single_file=name not in PARALLEL)
    return path


def write_profile(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The profile of all request columns: value labels, joint label counts, and counts per single label.

    In the counts each distinct ``unique_key`` counts once, so that repeated
    keys do not hide how many keys are good.
    """
    out = out_dir.rstrip("/")
    P.full_column_profile(spark, data_dir).write.mode("overwrite").parquet(f"{out}/column_profile")
    labels = spark.read.parquet(f"{out}/column_profile")
    write_details(labels, f"{out}/column_details")
    counted = labels.withColumn("n", F.when(F.col("column_name") == "unique_key", F.lit(1)).otherwise(F.col("n")))
    write_report(label_summary(counted).orderBy("column_name", "base_type", "semantic_type", "validity"),
                 f"{out}/column_label_counts", single_file=True)
    write_report(label_marginals(counted).orderBy("column_name", "dimension", "label"),
                 f"{out}/column_label_marginals", single_file=True)


def write_deduplicated_requests(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One row per distinct full request row, and the conflicting keys for review."""
    I.write_deduplicated(tables.read_requests(spark, data_dir), f"{out_dir.rstrip('/')}/requests_deduplicated",
                         f"{out_dir.rstrip('/')}/requests_conflicting_keys")


def write_reports(spark: SparkSession, data_dir: str, out_dir: str, names: Sequence[str] | None = None) -> list[str]:
    chosen = list(REPORTS) if not names else list(names)
    return [write_one(spark, data_dir, out_dir, n) for n in chosen]


def main(argv: Sequence[str]) -> None:
    from urbanlens.session import build_session
    if len(argv) < 2:
        raise SystemExit("usage: python -m urbanlens.plans.reports <data_dir> <out_dir> [report ...]")
    spark = build_session()
    data_dir, out_dir, names = argv[0], argv[1], argv[2:]
    for path in write_reports(spark, data_dir, out_dir, names):
        print(path)
    if not names:
        write_profile(spark, data_dir, out_dir)
        write_deduplicated_requests(spark, data_dir, out_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
