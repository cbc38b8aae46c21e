"""Column profiles of the request table: one label set per column.

Each job returns one row per distinct (column_name, value, base_type,
semantic_type, validity) with the number of rows ``n``.  Text columns are
configured as :class:`~urbanlens.operators.validate.TextRule` values below;
date, ZIP, coordinate, phone and key columns have their own label logic.

Labels that depend only on a value are computed on the distinct values of a
column.  Date columns whose validity depends on other dates of the same
request are labelled per row first and then counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.dates import seconds_to_date, wallclock_seconds
from urbanlens.functions.text import WHITESPACE_CLASS, strip
from urbanlens.functions.types import DATETIME, DECIMAL, INT, TEXT, base_type
from urbanlens.operators.validate import (
    INVALID, LABEL_COLUMNS, NULL, VALID, LabelExprs, TextRule, apply_labels, distinct_values,
    label_marginals, label_summary, label_text_values, mark_text, text_label_exprs,
)
from urbanlens.operators.zips import ZIP_SHAPE, mark_known_zip, zip_part
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources import tables
from urbanlens.sources.side_tables import value_list_entries

# ------------------------------------------------------------ settings ---

# Placeholder spellings that mark a missing value.
MISSING_TOKENS = ("Unspecified", "NA", "N/A", "N?A", "NA/")
FIRST_YEAR = 2009
LAST_YEAR = 2017
# Placeholder stored for "no date" in closed, due and resolution dates.
NO_DATE = "01/01/1900 12:00:00 AM"
# The city's bounding box, inclusive.
LATITUDE_RANGE = (40.477399, 40.917577)
LONGITUDE_RANGE = (-74.259090, -73.700272)

BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")
ADDRESS_TYPES = ("ADDRESS", "BLOCKFACE", "INTERSECTION", "LATLONG", "PLACENAME")
FACILITY_TYPES = ("DSNY GARAGE", "PRECINCT", "SCHOOL", "SCHOOL DISTRICT")
VEHICLE_TYPES = ("AMBULETTE / PARATRANSIT", "CAR SERVICE", "COMMUTER VAN", "GREEN TAXI")
PICKUP_LOCATIONS = ("GRAND CENTRAL STATION", "INTERSECTION", "JFK AIRPORT", "LA GUARDIA AIRPORT",
                    "NEW YORK-PENN STATION", "OTHER", "PORT AUTHORITY BUS TERMINAL")
ROAD_RAMPS = ("RAMP", "ROADWAY")
FERRY_DIRECTIONS = ("MANHATTAN BOUND", "STATEN ISLAND BOUND")
SCHOOL_REGIONS = tuple(f"REGION {i}" for i in range(1, 11)) + ("DISTRICT 75", "DISTRICT 79")
SCHOOL_STATES = ("NEW YORK", "NY")
YES_NO = ("N", "NO", "Y", "YES")
SCHOOL_SCOPES = ("CITYWIDE COMPLAINT", "SCHOOL")
# The twenty request statuses.
STATUSES = ("ASSIGNED", "CANCELLED", "CLOSED", "DRAFT", "EMAIL SENT", "IN PROGRESS",
            "IN PROGRESS - NEEDS APPROVAL", "OPEN", "PENDING", "STARTED", "TO BE REROUTED",
            "UNABLE TO RESPOND") + tuple(
    f"CLOSED - {x}" for x in ("BY PHONE", "EMAIL SENT", "IN-PERSON", "INSUFFICIENT INFO",
                              "LETTER SENT", "NO RESPONSE NEEDED", "OTHER", "TESTING"))

# Phone shape: any '(', optional '-', three digit-or-'+' characters, then optionally any ')',
# any '-', any white space, three digit-or-'+' characters, any '-', four digits.
PHONE_SHAPE = (r"^\(*-?[0-9+]{3}(\)*-*" + WHITESPACE_CLASS + r"*[0-9+]{3}-*[0-9]{4})?$")
# Point shape: '(' number ',' optional white space number ')'.
POINT_SHAPE = (r"^\((-?[0-9]+(\.[0-9]+)?)," + WHITESPACE_CLASS + r"*(-?[0-9]+(\.[0-9]+)?)\)$")


def _dictionary(column: str, list_name: str, semantic: str, any_case_nulls: bool,
                fallback: str = "NONE", extra_nulls: tuple[str, ...] = ()) -> TextRule:
    return TextRule(column=column, semantic=semantic, fallback=fallback,
                    null_tokens=MISSING_TOKENS + extra_nulls, null_tokens_any_case=any_case_nulls,
                    value_list=list_name)


def _enum(column: str, allowed: tuple[str, ...], semantic: str, nulls: tuple[str, ...]) -> TextRule:
    return TextRule(column=column, semantic=semantic, fallback="None", null_tokens=nulls, allowed=allowed)


DICTIONARY_RULES = (
    _dictionary("agency", "agency", "Agency", False),
    _dictionary("agency_name", "agency_name", "agency_name", False),
    _dictionary("complaint_type", "complaint_type", "COMPLAINT_TYPE", True),
    _dictionary("descriptor", "descriptor", "DESCRIPTOR", True),
    _dictionary("location_type", "location_type", "LOC_TYPE", True),
    _dictionary("street_name", "street_name", "Street", True),
    _dictionary("cross_street_1", "street_name", "Street", True),
    _dictionary("cross_street_2", "street_name", "Street", True),
    _dictionary("intersection_street_1", "street_name", "Street", True),
    _dictionary("intersection_street_2", "street_name", "Street", True),
    _dictionary("city", "city", "city", False, fallback="None"),
)

NAME_RULES = (
    TextRule("park_facility_name", "park", null_tokens=MISSING_TOKENS, value_list="park"),
    TextRule("school_name", "school", null_tokens=MISSING_TOKENS, value_list="school_name", fold_case=False),
    TextRule("school_number", "school_number", null_tokens=MISSING_TOKENS, value_list="school_number",
             fold_case=False, allow_int=True),
    TextRule("school_code", "school_code", null_tokens=MISSING_TOKENS, value_list="school_code",
             fold_case=False, allow_int=True),
)

TRANSPORT_RULES = (
    _dictionary("bridge_highway_name", "bridge_highway_name", "Bridge_Highway_Name", True),
    _dictionary("bridge_highway_direction", "bridge_highway_direction", "Bridge_Highway_Direction", True),
    _dictionary("bridge_highway_segment", "bridge_highway_segment", "Bridge_Highway_Segment", True),
    _dictionary("garage_lot_name", "garage_lot_name", "Garage_Name", True),
    _dictionary("ferry_terminal_name", "ferry_terminal_name", "ferry_terminal_name", True,
                extra_nulls=("NONE", "UNKNOWN")),
)

BOROUGH_RULES = (
    _enum("borough", BOROUGHS, "borough", ("Unspecified",)),
    _enum("park_borough", BOROUGHS, "park_borough", ("Unspecified",)),
    _enum("taxi_company_borough", BOROUGHS, "taxi_company_borough", ("Unspecified",)),
    _enum("address_type", ADDRESS_TYPES, "ADDRESS_TYPE", ("Unspecified",)),
)

FACILITY_RULES = (
    _enum("facility_type", FACILITY_TYPES, "FACILITY_TYPE", ("N/A",)),
    _enum("vehicle_type", VEHICLE_TYPES, "VEHICLE_TYPE", ("N/A",)),
    _enum("taxi_pickup_location", PICKUP_LOCATIONS, "TAXI_PICKUP_LOC", ("N/A",)),
    _enum("road_ramp", ROAD_RAMPS, "ROAD_MAP", ("N/A",)),
    _enum("ferry_direction", FERRY_DIRECTIONS, "FERRY_DIRECTION", ("N/A",)),
)

SCHOOL_ENUM_RULES = (
    _enum("school_region", SCHOOL_REGIONS, "school_region", ("Unspecified", "NA", "N/A")),
    _enum("school_state", SCHOOL_STATES, "school_state", ("Unspecified",)),
    _enum("school_not_found", YES_NO, "school_not_found_indicator", ("Unspecified", "NA", "N/A")),
    _enum("school_or_citywide_complaint", SCHOOL_SCOPES, "school_or_citywide_complaint_indicator",
          ("Unspecified", "NA", "N/A")),
)

STATUS_RULE = TextRule("status", "STATUS", null_tokens=("UNASSIGNED", "UNSPECIFIED"),
                       null_tokens_any_case=True, allowed=STATUSES)

COMMUNITY_BOARD_RULE = TextRule("community_board", "community_board", null_tokens=MISSING_TOKENS,
                                null_substring="Unspecified", value_list="community_board")

SCHOOL_CITY_RULE = _dictionary("school_city", "city", "school_city", False, fallback="None")

LANDMARK_RULE = TextRule("landmark", "Landmark", null_tokens=MISSING_TOKENS, null_tokens_any_case=True,
                         free_text=True, semantic_when_null=False)

ADDRESS_RULES = (
    TextRule("incident_address", "ADDRESS", fallback="NONE", null_tokens=MISSING_TOKENS,
             null_tokens_any_case=True, contains_list="street_name", collapse_reported=True),
    TextRule("school_address", "ADDRESS", fallback="NONE", null_tokens=MISSING_TOKENS,
             null_tokens_any_case=True, contains_list="street_name"),
)


# ------------------------------------------------------ value tables ---
#
# Every label family works on a table (column_name, v, ok, n): the stripped
# value, the per-row date-order flag (null for columns without one) and the
# number of rows.  Single-family jobs build the table for their own columns;
# the full profile builds it once for all 52 columns, so it scans the
# request table once and shuffles once, whatever the number of columns.

# Date order rules: column -> (peers it must not precede, peers it must not follow).
# The resolution date is compared with the created date on both sides, so it
# must equal it; (("created_date",), ("due_date", "closed_date")) is the
# evident intent and can be passed instead.
DATE_ORDER = {
    "closed_date": (("created_date", "due_date", "resolution_action_date"), ()),
    "due_date": (("created_date",), ()),
    "resolution_action_date": (("created_date",), ("created_date",)),
}


# The resolution date lies between the created date and the due and closed dates.
RESOLVED_BEFORE_CLOSING = {"resolution_action_date": (("created_date",), ("due_date", "closed_date"))}


def _date_flags(columns: Sequence[str], order: dict | None = None) -> dict[str, Column]:
    """Per row: is each date column in range, and in order against the dates of the same request?

    Null when the text is no 12-hour time.  Reads the stripped texts and
    their wall-clock seconds (``_at_`` and the column's name).  A column must
    not precede any of its ``not_before`` peers and must not follow any of its
    ``not_after`` peers.  Blank or unreadable peers impose nothing; equality
    passes.
    """
    rules = DATE_ORDER if order is None else order
    secs = {c: F.col(f"_at_{c}") for c in DATE_SEMANTICS}
    if order is not None:  # a peer without a date imposes nothing
        secs = {c: F.when(F.col(c) != NO_DATE, seconds) for c, seconds in secs.items()}

    def bound(peers, pick):
        cols = [secs[p] for p in peers]
        return cols[0] if len(cols) == 1 else pick(*cols)

    flags = {}
    for col in columns:
        not_before, not_after = rules.get(col, ((), ()))
        ok = _year_in_range(F.col(f"_at_{col}"))
        if not_before:
            ok = ok & F.coalesce(secs[col] >= bound(not_before, F.greatest), F.lit(True))
        if not_after:
            ok = ok & F.coalesce(secs[col] <= bound(not_after, F.least), F.lit(True))
        flags[col] = ok
    return flags


def value_table(requests: DataFrame, columns: tuple[str, ...] | list[str], order: dict | None = None,
                aggregate: bool = True) -> DataFrame:
    """(column_name, v, ok, n) for ``columns``, aggregated before the shuffle.

    The date flags are computed on the wide row, where each date is read once,
    and carried through ``unpivot`` as id columns; each long row keeps the flag
    of its column.  With ``aggregate`` false every cell stays a row with n = 1,
    for callers that aggregate once after labelling.
    """
    flags = _date_flags([c for c in columns if c in DATE_SEMANTICS], order)
    flag_names = {c: f"_ok_{c}" for c in flags}
    texts = dict.fromkeys([*columns, *(DATE_SEMANTICS if flags else ())])
    read = requests.select(*[strip(c).alias(c) for c in texts],
                           *[wallclock_seconds(strip(c)).alias(f"_at_{c}") for c in texts if c in DATE_SEMANTICS])
    wide = read.select(*columns, *[e.alias(flag_names[c]) for c, e in flags.items()])
    if len(columns) == 1:
        c = columns[0]
        long_form = wide.select(F.lit(c).alias("column_name"), F.col(c).alias("v"),
                                *[F.col(n) for n in flag_names.values()])
    else:
        long_form = wide.unpivot(list(flag_names.values()), list(columns), "column_name", "v")
    ok = F.lit(None).cast("boolean")
    for c, name in flag_names.items():
        ok = F.when(F.col("column_name") == c, F.col(name)).otherwise(ok)
    cells = long_form.select("column_name", "v", ok.alias("ok"))
    if not aggregate:
        return cells.withColumn("n", F.lit(1).cast("bigint"))
    return cells.groupBy("column_name", "v", "ok").agg(F.count(F.lit(1)).alias("n"))


def _only(values: DataFrame, columns) -> DataFrame:
    return values.where(F.col("column_name").isin(*columns))


def _labelled(values: DataFrame, columns, exprs: LabelExprs, typed_value: Column | None = None,
              base: Column | None = None) -> DataFrame:
    typed = typed_value if typed_value is not None else F.col("v")
    chosen = _only(values, columns).withColumn("base_type", base_type(typed) if base is None else base)
    return apply_labels(chosen, exprs)


def _merge_counts(labels: DataFrame) -> DataFrame:
    return labels.groupBy(*LABEL_COLUMNS[:-1]).agg(F.sum("n").cast("bigint").alias("n"))


# ---------------------------------------------------------- text rules ---

def profile_text_columns(requests: DataFrame, rules: tuple[TextRule, ...],
                         value_lists: DataFrame | None = None) -> DataFrame:
    values = distinct_values(requests, [r.column for r in rules])
    entries = value_list_entries(value_lists) if value_lists is not None else None
    return label_text_values(values, rules, entries)


# --------------------------------------------------------------- dates ---

DATE_SEMANTICS = {"created_date": "CREATED_DATE", "closed_date": "CLOSED_DATE",
                  "due_date": "DUE_DATE", "resolution_action_date": "RES_DATE"}


def _year_in_range(seconds: Column) -> Column:
    return F.year(seconds_to_date(seconds)).between(FIRST_YEAR, LAST_YEAR)


def date_label_exprs() -> LabelExprs:
    """Date labels over v, base_type and ok (in range and in order).

    created_date: a 12-hour time in 2009-2017 is VALID, blank NULL, all else
    INVALID (the 1900 placeholder too).  The other dates: TEXT is NULL when
    blank, else INVALID; the 1900 placeholder is NULL; other DATETIME is VALID
    when in 2009-2017 and in order; DATE and numbers are INVALID.
    Semantic type: the column's date name when DATETIME and VALID, else TEXT.
    """
    v = F.col("v")
    base = F.col("base_type")
    ok = F.col("ok")
    name = F.col("column_name")
    validity = (F.when(name == "created_date", F.when(v == "", F.lit(NULL))
                       .when((base == DATETIME) & ok, F.lit(VALID)).otherwise(F.lit(INVALID)))
                .when(base == TEXT, F.when(v == "", F.lit(NULL)).otherwise(F.lit(INVALID)))
                .when(base != DATETIME, F.lit(INVALID))
                .when(v == NO_DATE, F.lit(NULL))
                .when(ok, F.lit(VALID))
                .otherwise(F.lit(INVALID)))
    semantic_name = F.coalesce(*[F.when(name == c, F.lit(s)) for c, s in DATE_SEMANTICS.items()])
    sem = F.when((base == DATETIME) & (F.col("validity") == VALID), semantic_name).otherwise(F.lit("TEXT"))
    return LabelExprs(validity, sem, v)


def label_dates(values: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Labels of date cells; a cell with a flag has been read as a time before."""
    base = F.when(F.col("ok").isNotNull(), F.lit(DATETIME)).otherwise(base_type("v"))
    return _merge_counts(_labelled(values, columns, date_label_exprs(), base=base))


def profile_created(requests: DataFrame) -> DataFrame:
    """created_date: a 12-hour time in 2009-2017 is VALID, blank NULL, all else INVALID."""
    return label_dates(value_table(requests, ["created_date"], aggregate=False), ("created_date",))


def profile_closed(requests: DataFrame) -> DataFrame:
    """closed_date: VALID when in range and not before created, due or resolution date."""
    return label_dates(value_table(requests, ["closed_date"], aggregate=False), ("closed_date",))


def profile_due_and_resolution(requests: DataFrame, order: dict | None = None) -> DataFrame:
    """due_date must not precede the created time; by default the resolution date must equal it."""
    cols = ("due_date", "resolution_action_date")
    return label_dates(value_table(requests, cols, order, aggregate=False), cols)


def profile_resolution_before_closing(requests: DataFrame) -> DataFrame:
    """resolution_action_date: VALID between the created date and the due and closed dates."""
    column = ("resolution_action_date",)
    return label_dates(value_table(requests, column, RESOLVED_BEFORE_CLOSING, aggregate=False), column)


# ---------------------------------------------------------------- keys ---

def key_label_exprs() -> LabelExprs:
    """unique_key over v, n and base_type: INT keys seen once are VALID."""
    v = F.col("v")
    base = F.col("base_type")
    validity = (F.when(base == TEXT, F.when(v == "", F.lit(NULL)).otherwise(F.lit(INVALID)))
                .when(base == INT, F.when(F.col("n") == 1, F.lit(VALID)).otherwise(F.lit(INVALID)))
                .otherwise(F.lit(INVALID)))
    sem = F.when((base == INT) & (F.length(v) == 8), F.lit("key")).otherwise(F.lit("text"))
    return LabelExprs(validity, sem, v)


def profile_keys(requests: DataFrame) -> DataFrame:
    """One row per distinct stripped key with its row count and labels."""
    return _labelled(distinct_values(requests, ["unique_key"]), ["unique_key"], key_label_exprs())


# ----------------------------------------------------------------- ZIP ---

ZIP_COLUMNS = ("incident_zip", "school_zip")


def mark_known_zips(values: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Add ``zip_found`` for rows of the ZIP columns (other columns get no probe)."""
    is_zip_column = F.col("column_name").isin(*ZIP_COLUMNS)
    return mark_known_zip(values, F.when(is_zip_column, zip_part(F.col("v"))), zip_codes)


def zip_label_exprs() -> LabelExprs:
    """ZIP labels over v, base_type and zip_found."""
    v = F.col("v")
    base = F.col("base_type")
    found = F.col("zip_found")
    validity = (F.when(base == INT, F.when(found, F.lit(VALID)).otherwise(F.lit(INVALID)))
                .when(base == TEXT, F.when((v == "") | (v == "Unspecified"), F.lit(NULL))
                      .when(v.rlike(ZIP_SHAPE) & found, F.lit(VALID)).otherwise(F.lit(INVALID)))
                .otherwise(F.lit(INVALID)))
    shaped = (((base == INT) & (F.length(v) == 5)) | ((base == TEXT) & v.rlike(ZIP_SHAPE))
              | (F.col("validity") == NULL))
    return LabelExprs(validity, F.when(shaped, F.col("column_name")).otherwise(F.lit("None")), v)


def label_zips(values: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """incident_zip and school_zip against the known ZIP table."""
    return _labelled(mark_known_zips(_only(values, ZIP_COLUMNS), zip_codes), ZIP_COLUMNS, zip_label_exprs())


def profile_zips(requests: DataFrame, zip_codes: DataFrame) -> DataFrame:
    return label_zips(distinct_values(requests, list(ZIP_COLUMNS)), zip_codes)


# --------------------------------------------------------- coordinates ---

STATE_PLANE_COLUMNS = ("state_plane_x", "state_plane_y")
GEO_COLUMNS = ("latitude", "longitude", "location")


def _without_commas() -> Column:
    return strip(F.regexp_replace(F.col("v"), ",", ""))


def state_plane_label_exprs() -> LabelExprs:
    """State plane x / y (base type read without commas): any integer is VALID."""
    w = _without_commas()
    base = F.col("base_type")
    validity = F.when(w == "", F.lit(NULL)).when(base == INT, F.lit(VALID)).otherwise(F.lit(INVALID))
    positive = w.rlike(r"^\+?0*[1-9][0-9]*$")
    sem = F.when((base == INT) & positive, F.lit("STATE_PLANE_CORD")).otherwise(F.lit("TEXT"))
    return LabelExprs(validity, sem, F.col("v"))


def label_state_plane(values: DataFrame) -> DataFrame:
    return _labelled(values, STATE_PLANE_COLUMNS, state_plane_label_exprs(), _without_commas())


def profile_state_plane_of(requests: DataFrame) -> DataFrame:
    return label_state_plane(distinct_values(requests, list(STATE_PLANE_COLUMNS)))


def geo_label_exprs() -> LabelExprs:
    """latitude / longitude must be decimals in the box; location a point in it."""
    v = F.col("v")
    base = F.col("base_type")
    number = v.try_cast("double")
    point = v.rlike(POINT_SHAPE)
    p_lat = F.regexp_extract(v, POINT_SHAPE, 1).try_cast("double")
    p_lng = F.regexp_extract(v, POINT_SHAPE, 3).try_cast("double")
    in_box = point & p_lat.between(*LATITUDE_RANGE) & p_lng.between(*LONGITUDE_RANGE)
    col = F.col("column_name")
    valid = (F.when(col == "latitude", (base == DECIMAL) & number.between(*LATITUDE_RANGE))
             .when(col == "longitude", (base == DECIMAL) & number.between(*LONGITUDE_RANGE))
             .otherwise(in_box))
    validity = F.when(v == "", F.lit(NULL)).when(F.coalesce(valid, F.lit(False)), F.lit(VALID)).otherwise(F.lit(INVALID))
    sem = F.when(col == "location", F.when(point, F.lit("GEO_CODE")).otherwise(F.lit("TEXT"))).otherwise(F.lit("None"))
    return LabelExprs(validity, sem, v)


def label_geo(values: DataFrame) -> DataFrame:
    return _labelled(values, GEO_COLUMNS, geo_label_exprs())


def profile_geo(requests: DataFrame) -> DataFrame:
    return label_geo(distinct_values(requests, list(GEO_COLUMNS)))


def phone_label_exprs() -> LabelExprs:
    """school_phone_number by the phone shape; TEXT or INT allowed."""
    v = F.col("v")
    base = F.col("base_type")
    validity = (F.when(~base.isin(TEXT, INT), F.lit(INVALID))
                .when(v.isin("", "Unspecified", "NA", "N/A", "NA 0/0"), F.lit(NULL))
                .when(v.rlike(PHONE_SHAPE), F.lit(VALID))
                .otherwise(F.lit(INVALID)))
    sem = F.when(F.col("validity").isin(VALID, NULL), F.lit("school_phone_number")).otherwise(F.lit("None"))
    return LabelExprs(validity, sem, v)


def label_phone(values: DataFrame) -> DataFrame:
    return _labelled(values, ["school_phone_number"], phone_label_exprs())


def profile_phone(requests: DataFrame) -> DataFrame:
    return label_phone(distinct_values(requests, ["school_phone_number"]))


# ----------------------------------------------------------- base types ---

def base_type_histogram(requests: DataFrame) -> DataFrame:
    """Cells per (column, base type) over all 52 columns.

    Types are found per cell on the map side and only (column, type) counts
    are shuffled, so the shuffle stays tiny whatever the table size.
    """
    long_form = requests.select(*[strip(c).alias(c) for c in REQUEST_COLUMNS]).unpivot(
        [], list(REQUEST_COLUMNS), "column_name", "v")
    return (long_form.select("column_name", base_type(F.col("v")).alias("base_type"))
            .groupBy("column_name", "base_type").agg(F.count(F.lit(1)).alias("n")))


# --------------------------------------------------------- full profile ---

ALL_TEXT_RULES = (DICTIONARY_RULES + NAME_RULES + TRANSPORT_RULES + BOROUGH_RULES + FACILITY_RULES
                  + SCHOOL_ENUM_RULES + (STATUS_RULE, COMMUNITY_BOARD_RULE, LANDMARK_RULE, SCHOOL_CITY_RULE)
                  + ADDRESS_RULES)


def _families(text_rules: tuple[TextRule, ...]) -> list[tuple[tuple[str, ...], Callable[[], LabelExprs]]]:
    """The columns of each label family, with what builds its labels."""
    return [
        (("unique_key",), key_label_exprs),
        (tuple(DATE_SEMANTICS), date_label_exprs),
        (tuple(r.column for r in text_rules), lambda: text_label_exprs(text_rules)),
        (ZIP_COLUMNS, zip_label_exprs),
        (STATE_PLANE_COLUMNS, state_plane_label_exprs),
        (GEO_COLUMNS, geo_label_exprs),
        (("school_phone_number",), phone_label_exprs),
    ]


def _by_family(families, pick) -> Column:
    expr = None
    for cols, exprs in families:
        cond = F.col("column_name").isin(*cols)
        expr = F.when(cond, pick(exprs)) if expr is None else expr.when(cond, pick(exprs))
    return expr


def _label_values(requests: DataFrame, columns: list[str], text_rules: tuple[TextRule, ...],
                  value_lists: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Labels of the distinct values of ``columns``, each by its column's family.

    Only the rules of these columns enter the plan: with those of all 52
    columns, the generated code is too long for the JVM to compile.
    """
    rules = tuple(r for r in text_rules if r.column in columns)
    families = [(cols, labels()) for cols, labels in _families(rules) if set(cols) & set(columns)]
    marked = mark_text(value_table(requests, columns), rules, value_list_entries(value_lists))
    if set(columns) & set(ZIP_COLUMNS):
        marked = mark_known_zips(marked, zip_codes)
    else:
        marked = marked.withColumn("zip_found", F.lit(False))
    typed_value = F.col("v")
    if set(columns) & set(STATE_PLANE_COLUMNS):
        typed_value = F.when(F.col("column_name").isin(*STATE_PLANE_COLUMNS), _without_commas()).otherwise(typed_value)
    labelled = (marked.withColumn("_typed", typed_value).withColumn("base_type", base_type("_typed"))
                .withColumn("validity", _by_family(families, lambda e: e.validity))
                .withColumn("semantic_type", _by_family(families, lambda e: e.semantic))
                .withColumn("value", _by_family(families, lambda e: e.value)))
    return labelled.select(*LABEL_COLUMNS)


def profile_all(requests: DataFrame, value_lists: DataFrame, zip_codes: DataFrame,
                text_rules: tuple[TextRule, ...] = ALL_TEXT_RULES) -> DataFrame:
    """Every column's labels (the full table profile), each value shuffled once.

    Plans over disjoint columns, each reading only its own:

    * date columns are labelled per cell (their labels depend on the other
      dates of the request) and then counted per label row;
    * columns whose reported value is rewritten (white space collapsed) are
      counted per value, labelled, and counted again per reported value;
    * all others are counted per value and labelled, apart by what they are
      compared with: substring search, value list, ZIP table, fixed values or
      patterns.  So a value enters only the joins of its own column, never as a
      null key, and the code for each part stays short.

    ``text_rules`` replaces the built-in rules of the text columns; columns no
    family covers are left out.
    """
    covered = [c for c in REQUEST_COLUMNS if any(c in cols for cols, _ in _families(text_rules))]
    dates = [c for c in covered if c in DATE_SEMANTICS]
    rewritten = [r.column for r in text_rules if r.collapse_reported and r.column in covered]
    searched = {r.column for r in text_rules if r.contains_list}
    listed = {r.column for r in text_rules if r.value_list}
    texts = {r.column for r in text_rules}

    def lookup(column: str) -> str:
        return ("search" if column in searched else "list" if column in listed
                else "zip" if column in ZIP_COLUMNS else "fixed" if column in texts else "pattern")

    others: dict[str, list[str]] = {}
    for c in covered:
        if c not in dates and c not in rewritten:
            others.setdefault(lookup(c), []).append(c)
    parts = []
    if dates:
        parts.append(label_dates(value_table(requests, dates, aggregate=False), dates))
    if rewritten:
        parts.append(_merge_counts(_label_values(requests, rewritten, text_rules, value_lists, zip_codes)))
    for columns in others.values():
        parts.append(_label_values(requests, columns, text_rules, value_lists, zip_codes))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- jobs ---

def _req(spark, d):
    return tables.read_requests(spark, d)


def _lists(spark, d):
    return tables.read_value_lists_raw(spark, d)


def base_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_type_histogram(_req(spark, data_dir))


def profile_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_keys(_req(spark, data_dir))


def profile_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_created(_req(spark, data_dir))


def profile_closed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_closed(_req(spark, data_dir))


def profile_due_and_resolution_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_due_and_resolution(_req(spark, data_dir))


def profile_dictionary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), DICTIONARY_RULES, _lists(spark, data_dir))


def profile_school_and_park_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), NAME_RULES, _lists(spark, data_dir))


def profile_transport_dictionary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), TRANSPORT_RULES, _lists(spark, data_dir))


def profile_borough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), BOROUGH_RULES)


def profile_facility_and_transport_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), FACILITY_RULES)


def profile_school_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), SCHOOL_ENUM_RULES)


def profile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), (STATUS_RULE,))


def profile_community_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), (COMMUNITY_BOARD_RULE,), _lists(spark, data_dir))


def profile_zip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_zips(_req(spark, data_dir), tables.read_zip_codes_raw(spark, data_dir))


def profile_address_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), ADDRESS_RULES, _lists(spark, data_dir))


def profile_state_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_state_plane_of(_req(spark, data_dir))


def profile_geo_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_geo(_req(spark, data_dir))


def profile_phone_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_phone(_req(spark, data_dir))


def profile_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_text_columns(_req(spark, data_dir), (LANDMARK_RULE,))


def profile_school_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """school_city against the city list; missing tokens match in exact case."""
    return profile_text_columns(_req(spark, data_dir), (SCHOOL_CITY_RULE,), _lists(spark, data_dir))


def profile_resolution_date_against_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_resolution_before_closing(_req(spark, data_dir))


def full_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every value of all 52 columns, with the number of rows that hold it."""
    return profile_all(_req(spark, data_dir), _lists(spark, data_dir), tables.read_zip_codes_raw(spark, data_dir)
                       ).select(*LABEL_COLUMNS)


def profile_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per (column, base type, semantic type, validity) over every column."""
    return label_summary(profile_all(_req(spark, data_dir), _lists(spark, data_dir),
                                     tables.read_zip_codes_raw(spark, data_dir)))


def profile_label_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: cells per base type, per semantic type and per validity."""
    return label_marginals(profile_all(_req(spark, data_dir), _lists(spark, data_dir),
                                       tables.read_zip_codes_raw(spark, data_dir)))
