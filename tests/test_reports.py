"""Reports written as text keep every row and the job's order."""

import glob
import tempfile

from urbanlens.plans import reports as R
from urbanlens.plans import distributions as D
from urbanlens.plans import studies as S
from urbanlens.sources.writers import read_details, write_report


def read_lines(path):
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_distribution_report_is_ordered_tab_text(spark, small_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    R.write_reports(spark, small_dir, out, ["requests_by_status", "heating_vs_temperature",
                                            "heating_vs_temperature_summary"])
    status = read_lines(f"{out}/requests_by_status")
    expected = [f"{r['status']}\t{r['n']}" for r in D.requests_by_status(spark, small_dir).collect()]
    assert status == expected
    heating = read_lines(f"{out}/heating_vs_temperature")
    rows = S.heating_vs_temperature(spark, small_dir).collect()
    assert len(heating) == len(rows)
    first = rows[0]
    assert heating[0].startswith(first["day"].strftime("%Y%m%d") + f",{first['n']},")
    summary = read_lines(f"{out}/heating_vs_temperature_summary")
    assert [line.split(": ")[0] for line in summary][:2] == ["min_num_complaints", "quartile_1_num_complaints"]


def test_profile_of_all_columns_is_written_and_reads_back(spark, small_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    R.write_profile(spark, small_dir, out)
    rows = D.read_requests(spark, small_dir)
    profile = spark.read.parquet(f"{out}/column_profile")
    assert {r[0] for r in profile.groupBy("column_name").sum("n").select("sum(n)").distinct().collect()} == {rows.count()}
    details = read_details(spark, f"{out}/column_details")
    assert {r[0] for r in details.select("column_name").distinct().collect()} == set(rows.columns)
    counts = [line.split("\t") for line in read_lines(f"{out}/column_label_counts")]
    marginals = [line.split("\t") for line in read_lines(f"{out}/column_label_marginals")]
    keys = profile.where("column_name = 'unique_key'").count()  # each distinct key counts once
    assert sum(int(c[-1]) for c in counts if c[0] == "unique_key") == keys
    assert sum(int(m[-1]) for m in marginals if m[0] == "unique_key") == 3 * keys


def test_deduplicated_requests_are_written(spark, small_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    R.write_deduplicated_requests(spark, small_dir, out)
    assert spark.read.parquet(f"{out}/requests_deduplicated").count() <= D.read_requests(spark, small_dir).count()


def test_keys_that_differ_in_outer_spaces_stay_apart(spark):
    out = tempfile.mkdtemp(prefix="reports-")
    write_report(spark.createDataFrame([("Noise ", 1), ("Noise", 2), (" Noise", 3)], "k string, n int"), out, single_file=True)
    assert sorted(read_lines(out)) == sorted([" Noise\t3", "Noise \t1", "Noise\t2"])
