"""Physical plans: no Python evaluation, pruned scans, one scan for the full type profile."""

import pytest

from tests.helpers import job


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "requests_by_type", "closing_days_by_agency", "daily_zip_hotspots", "heating_vs_temperature",
    "vehicle_noise_vs_collisions_by_zip_summary", "profile_dictionary_columns", "profile_address_columns",
    "base_type_counts", "upsert_request_state", "dedupe_requests", "merge_request_extracts",
])
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(job(name)(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_distribution_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(job("closing_days_by_agency")(spark, small_dir))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "agency" in schema and "closed_date" in schema and "borough" not in schema


def test_type_profile_scans_once(spark, small_dir):
    text = plan_text(job("base_type_counts")(spark, small_dir))
    assert text.count("FileScan parquet") == 1


def test_full_profile_reads_each_column_at_most_twice(spark, small_dir):
    import re
    from urbanlens.plans import profiles as P
    from urbanlens.sources import tables
    df = P.profile_all(tables.read_requests(spark, small_dir), tables.read_value_lists_raw(spark, small_dir),
                       tables.read_zip_codes_raw(spark, small_dir))
    previous = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "500")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", previous)
    reads = {}
    for scan in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*service_requests", text):
        for column in {c.split("#")[0] for c in scan.split(",")}:
            reads[column.strip()] = reads.get(column.strip(), 0) + 1
    assert set(reads) == set(P.REQUEST_COLUMNS)
    assert max(reads.values()) <= 2
    assert {c for c, k in reads.items() if k == 2} <= {"incident_address", "school_address"}


def test_full_profile_applies_rules_to_their_own_columns_only(spark, small_dir):
    text = job("full_column_profile")(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    for semantic in ("STATE_PLANE_CORD", "GEO_CODE", "STATUS", "COMPLAINT_TYPE"):
        assert text.count(f"THEN {semantic} ") == 1


def test_closed_date_profile_reads_each_date_once(spark, small_dir):
    text = job("profile_closed_date")(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Once for each of the four dates, and once for closed dates that did not read.
    assert text.count("try_to_timestamp") == 5


def test_clean_table_shuffles_only_the_columns_it_returns(spark, small_dir):
    text = job("clean_request_table")(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in text.splitlines() if "Aggregate [" in line]
    assert grouped and not any("agency#" in line for line in grouped)


def test_full_profile_equals_family_jobs(spark, odd_dir):
    from tests.helpers import bag
    from urbanlens.plans import profiles as P
    from urbanlens.sources import tables
    names = ["profile_unique_key", "profile_created_date", "profile_closed_date", "profile_due_and_resolution_dates",
             "profile_dictionary_columns", "profile_school_and_park_names", "profile_transport_dictionary_columns",
             "profile_borough_columns", "profile_facility_and_transport_enums", "profile_school_enums",
             "profile_status", "profile_community_board", "profile_zip_columns", "profile_address_columns",
             "profile_state_plane", "profile_geo_columns", "profile_phone_column", "profile_landmark",
             "profile_school_city"]
    parts = [job(n)(spark, odd_dir).select("column_name", "value", "base_type", "semantic_type", "validity", "n")
             for n in names]
    full = P.profile_all(tables.read_requests(spark, odd_dir), tables.read_value_lists_raw(spark, odd_dir),
                         tables.read_zip_codes_raw(spark, odd_dir))
    expected = bag(r for p in parts for r in p.collect())
    assert bag(full.collect()) == expected
    assert {r[0] for r in expected} == set(P.REQUEST_COLUMNS)


@pytest.mark.parametrize("name", ["upsert_request_state", "dedupe_requests", "profile_unique_key",
                                  "requests_by_type_city", "vehicle_noise_vs_collisions_by_zip"])
def test_keyed_jobs_use_no_window(spark, small_dir, name):
    assert "Window" not in plan_text(job(name)(spark, small_dir))


def test_hot_key_keeps_every_row(spark):
    from pyspark.sql import functions as F
    from tests.helpers import request_rows
    from urbanlens.plans import distributions as D
    from urbanlens.plans import ingest as I
    # One key and one type hold most of the rows (made-up rows for the test).
    rows = [{"unique_key": "1", "complaint_type": "Noise", "city": "X"}] * 300
    rows += [{"unique_key": str(i), "complaint_type": f"T{i % 7}", "city": "Y"} for i in range(2, 200)]
    df = request_rows(spark, rows).repartition(8)
    versions = {r["unique_key"]: (r["copies"], r["kind"]) for r in I.request_versions(df).collect()}
    assert versions["1"] == (300, "repeat") and len(versions) == 199
    counts = {r["complaint_type"]: r["n"] for r in D.count_by_type(df).collect()}
    assert counts["Noise"] == 300 and sum(counts.values()) == 498
    assert D.count_by_type_city(df).agg(F.sum("n")).first()[0] == 498


def test_full_profile_covers_every_column(spark, small_dir):
    from urbanlens.plans import profiles as P
    from urbanlens.sources import tables
    df = P.profile_all(tables.read_requests(spark, small_dir), tables.read_value_lists_raw(spark, small_dir),
                       tables.read_zip_codes_raw(spark, small_dir))
    assert {r[0] for r in df.select("column_name").distinct().collect()} == set(P.REQUEST_COLUMNS)


def test_upsert_parses_each_line_once(spark, small_dir):
    assert plan_text(job("upsert_request_state")(spark, small_dir)).count("from_csv") == 1
