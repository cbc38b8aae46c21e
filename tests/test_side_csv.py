"""Raw side-table exports read by position give the same typed rows."""

import tempfile

from pyspark.sql import functions as F

from tests.helpers import bag
from urbanlens.sources import side_tables as side
from urbanlens.sources import tables


def as_csv_text(df, folder):
    """Write a table as headerless CSV text lines."""
    df.write.mode("overwrite").option("header", "false").option("escape", '"').option("emptyValue", "").csv(folder)


def test_weather_and_rent_exports(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="side-csv-")
    weather = tables.read_weather_raw(spark, odd_dir).select(*side.WEATHER_FIELDS)
    as_csv_text(weather, f"{root}/weather")
    assert bag(side.parse_weather(side.read_weather_csv(spark, f"{root}/weather")).collect()) == \
        bag(side.parse_weather(weather).collect())
    rent = tables.read_rent_raw(spark, odd_dir).select(*side.RENT_FIELDS)
    as_csv_text(rent, f"{root}/rent")
    assert bag(side.parse_income(side.read_rent_csv(spark, f"{root}/rent")).collect()) == \
        bag(side.parse_income(rent).collect())


def test_collision_export_drops_header_lines(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="side-csv-")
    raw = tables.read_collisions_raw(spark, odd_dir).select(*side.COLLISION_FIELDS)
    header = spark.createDataFrame([("CRASH DATE", "CRASH TIME", "BOROUGH", "ZIP CODE")], raw.schema)
    as_csv_text(header.unionByName(raw), f"{root}/collisions")
    got = side.parse_collisions(side.read_collisions_csv(spark, f"{root}/collisions"))
    assert got.columns == ["day", "borough", "zip"]
    want = side.parse_collisions(tables.read_collisions_raw(spark, odd_dir)).drop("collision_id")
    assert bag(got.collect()) == bag(want.collect())
    assert got.where(F.col("borough") == "BOROUGH").count() == 0
