"""Cell labels for hand-picked values, each checked against the rule it exercises.

All request values below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tests.helpers import request_rows
from urbanlens.functions.types import base_type
from urbanlens.plans import profiles as P

# Allowed values used by these tests (made up for the test).
LISTS = [("street_name", "MAIN STREET"), ("street_name", "42"), ("agency", "DPR"),
         ("school_name", "Hill School"), ("school_number", "123"), ("community_board", "01 BRONX"),
         ("street_name", ""), ("agency", "DPR")]
ZIPS = [("10001", "MANHATTAN"), ("10001", "BRONX")]


def labels(df, value, column=None):
    rows = [r for r in df.collect() if r["value"] == value and (column is None or r["column_name"] == column)]
    assert len(rows) == 1, rows
    r = rows[0]
    return r["base_type"], r["semantic_type"], r["validity"], r["n"]


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame(LISTS, "list_name string, entry string")


@pytest.fixture(scope="module")
def zips(spark):
    return spark.createDataFrame(ZIPS, "zip string, area string")


@pytest.mark.parametrize("text,expected", [
    ("123", "INT"), ("-0012", "INT"), ("123456789012345678901234", "INT"),
    ("1.5", "DECIMAL"), ("1e3", "DECIMAL"), (".5", "DECIMAL"), ("5.", "DECIMAL"), ("NaN", "DECIMAL"),
    ("-Infinity", "DECIMAL"), ("1d", "TEXT"), ("0x1p3", "TEXT"),
    ("01/02/2016", "DATE"), ("1/2/2016", "DATE"), ("02/30/2016", "TEXT"),
    ("1/2/2016 1:2:3 pm", "DATETIME"), ("01/02/2016  01:02:03 AM", "DATETIME"),
    ("02/30/2016 01:00:00 AM", "TEXT"), ("01/02/2016 13:00:00 PM", "TEXT"), ("01/02/2016 00:10:00 AM", "TEXT"),
    ("", "TEXT"), ("N/A", "TEXT"),
])
def test_base_types(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(base_type(F.col("v"))).first()[0]
    assert got == expected


def test_unique_key(spark):
    df = request_rows(spark, [{"unique_key": "123"}, {"unique_key": "10000042"}, {"unique_key": " 10000042 "},
                              {"unique_key": ""}, {"unique_key": "abc"}, {"unique_key": "1.5"}])
    out = P.profile_keys(df)
    assert labels(out, "123") == ("INT", "text", "VALID", 1)
    assert labels(out, "10000042") == ("INT", "key", "INVALID", 2)
    assert labels(out, "") == ("TEXT", "text", "NULL", 1)
    assert labels(out, "abc") == ("TEXT", "text", "INVALID", 1)
    assert labels(out, "1.5") == ("DECIMAL", "text", "INVALID", 1)


def test_created_date(spark):
    df = request_rows(spark, [{"created_date": v} for v in
                              ["1/2/2016 1:2:3 pm", "01/02/2016", "02/30/2016 01:00:00 AM",
                               "01/01/1900 12:00:00 AM", "", "01/02/2018 01:00:00 AM"]])
    out = P.profile_created(df)
    assert labels(out, "1/2/2016 1:2:3 pm")[:3] == ("DATETIME", "CREATED_DATE", "VALID")
    assert labels(out, "01/02/2016")[:3] == ("DATE", "TEXT", "INVALID")
    assert labels(out, "02/30/2016 01:00:00 AM")[:3] == ("TEXT", "TEXT", "INVALID")
    assert labels(out, "01/01/1900 12:00:00 AM")[:3] == ("DATETIME", "TEXT", "INVALID")
    assert labels(out, "")[:3] == ("TEXT", "TEXT", "NULL")
    assert labels(out, "01/02/2018 01:00:00 AM")[:3] == ("DATETIME", "TEXT", "INVALID")


def test_closed_and_resolution_dates(spark):
    df = request_rows(spark, [
        {"created_date": "01/05/2016 09:00:00 AM", "closed_date": "01/01/1900 12:00:00 AM"},
        {"created_date": "01/01/2016 09:00:00 AM", "closed_date": "01/05/2016 09:00:00 AM",
         "due_date": "01/06/2016 09:00:00 AM"},
        {"created_date": "01/01/2016 09:00:00 AM", "closed_date": "01/06/2016 09:00:00 AM",
         "due_date": "01/06/2016 09:00:00 AM", "resolution_action_date": "01/01/2016 09:00:00 AM"},
        {"created_date": "garbage", "closed_date": "01/07/2016 09:00:00 AM", "due_date": ""},
        {"created_date": "01/05/2016 09:00:00 AM", "resolution_action_date": "01/05/2016 09:00:01 AM"},
    ])
    closed = P.profile_closed(df)
    assert labels(closed, "01/01/1900 12:00:00 AM")[:3] == ("DATETIME", "TEXT", "NULL")
    assert labels(closed, "01/05/2016 09:00:00 AM")[:3] == ("DATETIME", "TEXT", "INVALID")
    assert labels(closed, "01/06/2016 09:00:00 AM")[:3] == ("DATETIME", "CLOSED_DATE", "VALID")
    assert labels(closed, "01/07/2016 09:00:00 AM")[:3] == ("DATETIME", "CLOSED_DATE", "VALID")
    dr = P.profile_due_and_resolution(df)
    assert labels(dr, "01/01/2016 09:00:00 AM", "resolution_action_date")[:3] == ("DATETIME", "RES_DATE", "VALID")
    assert labels(dr, "01/05/2016 09:00:01 AM", "resolution_action_date")[:3] == ("DATETIME", "TEXT", "INVALID")
    assert labels(dr, "01/06/2016 09:00:00 AM", "due_date")[:3] == ("DATETIME", "DUE_DATE", "VALID")


def test_odd_dates(spark):
    names = ("created_date", "closed_date", "due_date", "resolution_action_date")
    day, padded, none = "01/02/2016 01:00:00 PM", " 1/2/2016  1:00:00\tpm ", "01/01/1900 12:00:00 AM"
    rows = [(None, None, None, None), (day, None, "", "13/01/2016 01:00:00 PM"), (padded, day, none, padded),
            (padded, day, none, padded), (none, "01/02/2018 01:00:00 PM", "01/02/2016", "7"),
            ("02/30/2016 01:00:00 PM", "01/01/2016 01:00:00 PM", day, day)]
    requests = request_rows(spark, [dict(zip(names, row)) for row in rows])
    got = {(r["column_name"], r["value"]): (r["base_type"], r["semantic_type"], r["validity"], r["n"])
           for r in P.label_dates(P.value_table(requests, names, aggregate=False), names).collect()}
    assert got == {
        ("created_date", ""): ("TEXT", "TEXT", "NULL", 1), ("created_date", day): ("DATETIME", "CREATED_DATE", "VALID", 1),
        ("created_date", padded.strip()): ("DATETIME", "CREATED_DATE", "VALID", 2),
        ("created_date", none): ("DATETIME", "TEXT", "INVALID", 1),
        ("created_date", "02/30/2016 01:00:00 PM"): ("TEXT", "TEXT", "INVALID", 1),
        ("closed_date", ""): ("TEXT", "TEXT", "NULL", 2), ("closed_date", day): ("DATETIME", "CLOSED_DATE", "VALID", 2),
        ("closed_date", "01/02/2018 01:00:00 PM"): ("DATETIME", "TEXT", "INVALID", 1),
        ("closed_date", "01/01/2016 01:00:00 PM"): ("DATETIME", "TEXT", "INVALID", 1),
        ("due_date", ""): ("TEXT", "TEXT", "NULL", 2), ("due_date", none): ("DATETIME", "TEXT", "NULL", 2),
        ("due_date", "01/02/2016"): ("DATE", "TEXT", "INVALID", 1), ("due_date", day): ("DATETIME", "DUE_DATE", "VALID", 1),
        ("resolution_action_date", ""): ("TEXT", "TEXT", "NULL", 1),
        ("resolution_action_date", "13/01/2016 01:00:00 PM"): ("TEXT", "TEXT", "INVALID", 1),
        ("resolution_action_date", padded.strip()): ("DATETIME", "RES_DATE", "VALID", 2),
        ("resolution_action_date", "7"): ("INT", "TEXT", "INVALID", 1),
        ("resolution_action_date", day): ("DATETIME", "RES_DATE", "VALID", 1)}


def test_dictionary_columns(spark, lists):
    df = request_rows(spark, [{"agency": "dpr", "complaint_type": "unspecified", "street_name": "42"},
                              {"agency": "unspecified", "street_name": "MAIN STREET "},
                              {"agency": "Unspecified", "street_name": "maple"}])
    out = P.profile_text_columns(df, P.DICTIONARY_RULES, lists)
    assert labels(out, "dpr", "agency")[:3] == ("TEXT", "Agency", "VALID")
    assert labels(out, "unspecified", "agency")[:3] == ("TEXT", "NONE", "INVALID")
    assert labels(out, "Unspecified", "agency")[:3] == ("TEXT", "Agency", "NULL")
    assert labels(out, "unspecified", "complaint_type")[:3] == ("TEXT", "COMPLAINT_TYPE", "NULL")
    assert labels(out, "42", "street_name")[:3] == ("INT", "NONE", "INVALID")
    assert labels(out, "MAIN STREET", "street_name")[:3] == ("TEXT", "Street", "VALID")
    assert labels(out, "maple", "street_name")[:3] == ("TEXT", "NONE", "INVALID")
    city = labels(out, "", "city")
    assert city[:3] == ("TEXT", "city", "NULL") and city[3] == 3


def test_school_names_are_case_sensitive(spark, lists):
    df = request_rows(spark, [{"school_name": "HILL SCHOOL", "school_number": "123"},
                              {"school_name": "Hill School", "school_number": "Unspecified"}])
    out = P.profile_text_columns(df, P.NAME_RULES, lists)
    assert labels(out, "HILL SCHOOL", "school_name")[:3] == ("TEXT", "None", "INVALID")
    assert labels(out, "Hill School", "school_name")[:3] == ("TEXT", "school", "VALID")
    assert labels(out, "123", "school_number")[:3] == ("INT", "school_number", "VALID")


def test_addresses_use_plain_substrings(spark, lists):
    df = request_rows(spark, [{"incident_address": "9 domain streetcar"},
                              {"incident_address": "9 MAIN  STREET"},
                              {"incident_address": "12 Elm Road"},
                              {"school_address": "N/A"}])
    out = P.profile_text_columns(df, P.ADDRESS_RULES, lists)
    assert labels(out, "9 domain streetcar", "incident_address")[:3] == ("TEXT", "ADDRESS", "VALID")
    assert labels(out, "9 MAIN STREET", "incident_address")[:3] == ("TEXT", "NONE", "INVALID")
    assert labels(out, "12 Elm Road", "incident_address")[:3] == ("TEXT", "NONE", "INVALID")
    assert labels(out, "N/A", "school_address")[:3] == ("TEXT", "ADDRESS", "NULL")


def test_zip_columns(spark, zips):
    df = request_rows(spark, [{"incident_zip": v} for v in ["10001-1234", "99999", "N/A", "Unspecified", "10001", ""]])
    out = P.profile_zips(df, zips)
    assert labels(out, "10001-1234", "incident_zip")[:3] == ("TEXT", "incident_zip", "VALID")
    assert labels(out, "99999", "incident_zip")[:3] == ("INT", "incident_zip", "INVALID")
    assert labels(out, "N/A", "incident_zip")[:3] == ("TEXT", "None", "INVALID")
    assert labels(out, "Unspecified", "incident_zip")[:3] == ("TEXT", "incident_zip", "NULL")
    assert labels(out, "10001", "incident_zip") == ("INT", "incident_zip", "VALID", 1)


def test_landmark_board_and_coordinates(spark, lists):
    df = request_rows(spark, [
        {"landmark": "N/A", "community_board": "0 Unspecified", "state_plane_x": "1,001,234",
         "latitude": "40.917577", "longitude": "-74", "location": "(40.7, -74)", "school_phone_number": "311"},
        {"landmark": "NaN", "community_board": "01 bronx", "state_plane_x": "-5",
         "latitude": "", "longitude": "-73.9", "location": "(0, 0)", "school_phone_number": "(212) 555-0100"},
        {"landmark": "1D", "community_board": "Unspecified BRONX", "state_plane_x": "1.5",
         "location": "(40.7,-73.9) x", "school_phone_number": "212 555 0100"},
    ])
    lm = P.profile_text_columns(df, (P.LANDMARK_RULE,))
    assert labels(lm, "N/A")[:3] == ("TEXT", "None", "NULL")
    assert labels(lm, "NaN")[:3] == ("DECIMAL", "None", "INVALID")
    assert labels(lm, "1D")[:3] == ("TEXT", "Landmark", "VALID")
    cb = P.profile_text_columns(df, (P.COMMUNITY_BOARD_RULE,), lists)
    assert labels(cb, "0 Unspecified")[:3] == ("TEXT", "community_board", "NULL")
    assert labels(cb, "Unspecified BRONX")[:3] == ("TEXT", "community_board", "NULL")
    assert labels(cb, "01 bronx")[:3] == ("TEXT", "community_board", "VALID")
    sp = P.profile_state_plane_of(df)
    assert labels(sp, "1,001,234", "state_plane_x")[:3] == ("INT", "STATE_PLANE_CORD", "VALID")
    assert labels(sp, "-5", "state_plane_x")[:3] == ("INT", "TEXT", "VALID")
    assert labels(sp, "1.5", "state_plane_x")[:3] == ("DECIMAL", "TEXT", "INVALID")
    geo = P.profile_geo(df)
    assert labels(geo, "40.917577", "latitude")[:3] == ("DECIMAL", "None", "VALID")
    assert labels(geo, "-74", "longitude")[:3] == ("INT", "None", "INVALID")
    assert labels(geo, "(40.7, -74)", "location")[:3] == ("TEXT", "GEO_CODE", "VALID")
    assert labels(geo, "(0, 0)", "location")[:3] == ("TEXT", "GEO_CODE", "INVALID")
    assert labels(geo, "(40.7,-73.9) x", "location")[:3] == ("TEXT", "TEXT", "INVALID")
    ph = P.profile_phone(df)
    assert labels(ph, "311")[:3] == ("INT", "school_phone_number", "VALID")
    assert labels(ph, "(212) 555-0100")[:3] == ("TEXT", "school_phone_number", "VALID")
    assert labels(ph, "212 555 0100")[:3] == ("TEXT", "None", "INVALID")


def test_enums_and_status(spark):
    df = request_rows(spark, [{"borough": "queens", "status": "closed - by phone", "road_ramp": "N/A"},
                              {"borough": "unspecified", "status": "Unassigned", "road_ramp": "n/a"},
                              {"borough": "Unspecified", "status": "Done", "road_ramp": "Ramp"}])
    b = P.profile_text_columns(df, P.BOROUGH_RULES)
    assert labels(b, "queens", "borough")[:3] == ("TEXT", "borough", "VALID")
    assert labels(b, "unspecified", "borough")[:3] == ("TEXT", "None", "INVALID")
    assert labels(b, "Unspecified", "borough")[:3] == ("TEXT", "borough", "NULL")
    s = P.profile_text_columns(df, (P.STATUS_RULE,))
    assert labels(s, "closed - by phone")[:3] == ("TEXT", "STATUS", "VALID")
    assert labels(s, "Unassigned")[:3] == ("TEXT", "STATUS", "NULL")
    assert labels(s, "Done")[:3] == ("TEXT", "None", "INVALID")
    f = P.profile_text_columns(df, P.FACILITY_RULES)
    assert labels(f, "n/a", "road_ramp")[:3] == ("TEXT", "None", "INVALID")
    assert labels(f, "Ramp", "road_ramp")[:3] == ("TEXT", "ROAD_MAP", "VALID")


def test_label_counts_sum_to_rows(spark, small_dir):
    from urbanlens.sources.tables import read_requests, read_value_lists_raw, read_zip_codes_raw
    from urbanlens.operators.validate import label_marginals, label_summary
    requests = read_requests(spark, small_dir)
    rows = requests.count()
    keys = requests.select(F.btrim(F.coalesce("unique_key", F.lit("")), F.lit(" \t\n\r\x0b\x0c"))).distinct().count()
    labels_all = P.profile_all(requests, read_value_lists_raw(spark, small_dir), read_zip_codes_raw(spark, small_dir))
    summary = label_summary(labels_all)
    per_column = {r["column_name"]: r["n"] for r in summary.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    assert len(per_column) == 52
    for column, n in per_column.items():
        assert n == rows, column
    assert labels_all.where(F.col("column_name") == "unique_key").count() == keys
    marg = label_marginals(labels_all)
    by_dim = marg.groupBy("column_name", "dimension").agg(F.sum("n").alias("n")).collect()
    for r in by_dim:
        assert r["n"] == per_column[r["column_name"]]


def test_resolution_rule_can_use_due_and_closed_dates(spark):
    df = request_rows(spark, [{"created_date": "01/01/2016 09:00:00 AM", "resolution_action_date": "01/03/2016 09:00:00 AM",
                               "due_date": "01/05/2016 09:00:00 AM", "closed_date": "01/04/2016 09:00:00 AM"}])
    default = P.profile_due_and_resolution(df)
    assert labels(default, "01/03/2016 09:00:00 AM", "resolution_action_date")[2] == "INVALID"
    order = dict(P.DATE_ORDER, resolution_action_date=(("created_date",), ("due_date", "closed_date")))
    fixed = P.profile_due_and_resolution(df, order)
    assert labels(fixed, "01/03/2016 09:00:00 AM", "resolution_action_date")[:3] == ("DATETIME", "RES_DATE", "VALID")
