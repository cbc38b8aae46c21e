"""Nearest entries and nearest points against a comparison of every pair.  All values are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from tests.helpers import request_rows
from urbanlens.operators.nearest_point import nearest_points
from urbanlens.operators.nearest_text import nearest_entries
from urbanlens.plans import places, repairs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_nearest_entry_is_exact(spark):
    rng = random.Random(2)
    entries = [("random", "".join(rng.choices("ABCÉ ", k=rng.randint(1, 12)))) for _ in range(150)]
    entries += [("streets", f"{name} STREET") for name in ("OAK", "ELM", "MAPLE", "PINE", "CEDAR")] * 2
    entries += [("short", "X"), ("short", ""), ("empty", "")]
    texts = [("random", "".join(rng.choices("ABCÉ Z", k=rng.randint(1, 14)))) for _ in range(300)]
    texts += [("random", "Q" * 60), ("short", "HELLO"), ("short", "Y"), ("streets", "OKA STREET"), ("streets", "ZZZ"),
              ("streets", "MAPEL STRET"), ("empty", "A"), ("no such list", "A")]
    got = nearest_entries(spark.createDataFrame(texts, "list_name string, text string"),
                          spark.createDataFrame(entries, "list_name string, entry string")).collect()
    assert len(got) == len(set(texts))
    for name, text, suggestion, distance in got:
        options = [(edits(text, entry), entry) for listed, entry in entries if listed == name and entry]
        assert (distance, suggestion) == (min(options) if options else (None, None))


def test_near_texts_meet_few_entries(spark):
    # A misspelt value is compared with entries that share its rare pairs, not with the list of 2,000.
    rng = random.Random(3)
    names = ["".join(rng.choices("ABCDEFGHIJKLMNOPRSTUVW", k=10)) for _ in range(2000)]
    entries = spark.createDataFrame([("a", f"{n} STREET") for n in names], "list_name string, entry string")
    texts = spark.createDataFrame([("a", f"{n[:4]}{n[5:]} STREET") for n in names[:200]], "list_name string, text string")
    result = nearest_entries(texts, entries)
    assert {r["distance"] for r in result.collect()} == {1}


def test_suggestions_ignore_case_and_count_rows(spark):
    requests = request_rows(spark, [{"city": c} for c in ("Brooklin", "BROOKLIN", " BROOKLIN ", "Brooklyn", "", "12")])
    lists = spark.createDataFrame([("city", "BROOKLYN"), ("city", "BROOKLYN"), ("city", ""), ("agency", "X")],
                                  "list_name string, entry string")
    got = repairs.suggest_corrections(requests, lists).collect()
    assert sorted(map(tuple, got)) == [("city", "BROOKLIN", 2, "BROOKLYN", 1), ("city", "Brooklin", 1, "BROOKLYN", 1)]


def metres(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_nearest_point_is_exact(spark):
    rng = random.Random(3)
    south_north, west_east = places.LATITUDE_RANGE, places.LONGITUDE_RANGE

    def place():
        kind = rng.choice("anywhere centre corner".split())
        if kind == "anywhere":
            return rng.uniform(*south_north), rng.uniform(*west_east)
        if kind == "centre":
            return rng.gauss(40.7, 0.002), rng.gauss(-73.9, 0.002)
        return rng.choice(south_north), rng.choice(west_east)

    points = [(day, *place()) for day in range(6) for _ in range(100)]
    candidates = [(day, *place(), 6 * i + day) for day, n in enumerate((0, 1, 3, 40, 400)) for i in range(n)]
    candidates += [(4, 40.7, -73.9, 10**9 - i) for i in range(300)]  # one crowded spot: its smallest id wins
    points += [(4, 40.7, -73.9)] * 50
    got = nearest_points(spark.createDataFrame(points, "day int, latitude double, longitude double"),
                         spark.createDataFrame(candidates, "day int, latitude double, longitude double, candidate_id long"),
                         "day", places.CITY_CELLS).collect()
    assert len(got) == len({p for p in points if 0 < p[0] < 5})
    for r in got:
        options = [(metres((r["latitude"], r["longitude"]), c[1:3]), c[3]) for c in candidates if c[0] == r["day"]]
        distance = min(options)[0]
        assert abs(distance - r["distance_m"]) < 1e-6
        assert r["candidate_id"] in {i for d, i in options if d < distance + 1e-6}
    assert [r["candidate_id"] for r in got if tuple(r)[:3] == (4, 40.7, -73.9)] == [10**9 - 299]


def test_requests_without_place_or_collision_are_left_out(spark):
    base = {"complaint_type": " noise - vehicle ", "created_date": "01/02/2015 01:00:00 PM", "latitude": "40.7", "longitude": "-73.9"}
    requests = request_rows(spark, [base | {"unique_key": "1"}, base | {"unique_key": "1"}, base | {"unique_key": "2", "latitude": ""},
                                    base | {"unique_key": "3", "created_date": "01/03/2015 01:00:00 PM"},
                                    base | {"unique_key": "4", "complaint_type": "Noise"}])
    crashes = spark.createDataFrame([(7, "01/02/2015", 40.7, -73.9), (6, "01/02/2015", 40.7, -73.9), (1, "01/02/2015", 0.0, 0.0),
                                     (2, "01/03/2015", None, None)],
                                    "collision_id long, crash_date string, latitude double, longitude double")
    got = places.nearest_collisions(requests, crashes).select("unique_key", "collision_id", F.round("distance_m", 3)).collect()
    assert list(map(tuple, got)) == [("1", 6, 0.0)] * 2
