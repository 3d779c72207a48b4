"""Generic readers, writers and column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import columns, dates
from strata.operators import relational as rel


def test_upsert_by_key(spark):
    cur = spark.createDataFrame([("a", "d1", 1), ("a", "d2", 2)], "ds string, day string, n int")
    upd = spark.createDataFrame([("a", "d2", 5), ("a", "d3", 6)], "ds string, day string, n int")
    got = sorted(map(tuple, rel.upsert_by_key(cur, upd, ["ds", "day"]).collect()))
    assert got == [("a", "d1", 1), ("a", "d2", 5), ("a", "d3", 6)]


def test_rank_grouped(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "y", 3), (1, "x", 1), (2, "z", 9)],
                               "uid int, attr string, ts int")
    got = sorted((r.uid, r.attr, r["rank"]) for r in
                 rel.rank_grouped(df, ["uid"], ["attr"], "ts").collect())
    assert got == [(1, "x", 1), (1, "y", 2), (2, "z", 1)]


def test_item_sets_and_lookup(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c", "a", "d"], {"tea": 3})],
                               "a array<string>, b array<string>, m map<string,int>")
    c = columns.compare_item_sets(F.col("a"), F.col("b"))
    r = df.select(c["shared"].alias("s"), c["shared_count"].alias("n"),
                  c["only_in_b"].alias("o"),
                  columns.lookup_with_default(F.col("m"), F.lit("milk"), 0).alias("x")).first()
    assert (r.s, r.n, r.o, r.x) == (["a", "b"], 2, ["c", "d"], 0)


def test_timestamp_conversions(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:05", "bad")], "t string, u string")
    r = df.select(dates.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts"),
                  dates.parse_timestamp("u", "yyyy-MM-dd").alias("bad")).first()
    assert r.ts == dt.datetime(2024, 3, 1, 10, 0, 5) and r.bad is None
    r2 = df.select(dates.elapsed_seconds(
        dates.parse_timestamp(F.lit("2024-03-01 10:00:00"), "yyyy-MM-dd HH:mm:ss"),
        dates.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss")).alias("e")).first()
    assert r2.e == 5


def test_static_partition_insert_touches_only_its_partition(spark):
    from strata.plans import loads
    from strata.sources.warehouse import Warehouse
    wh = Warehouse(spark)
    old = spark.createDataFrame([("Ann", 40, "20240331")], "name string, age int, date string")
    wh.overwrite(old, "people_lines", ["date"])
    # made-up text records for the test
    lines = spark.createDataFrame([("  Bo   7 ",), ("Cy x",), ("Di",)], "line string")
    out = loads.load_people_lines(wh, lines, "people_lines", "date", "20240401")
    got = sorted((r.date, r.name, r.age) for r in out.collect())
    assert got == [("20240331", "Ann", 40), ("20240401", "Bo", 7), ("20240401", "Cy", None),
                   ("20240401", "Di", None)]


def test_store_window_replacement_covers_numeric_days(spark):
    from strata.functions.dates import DayWindow
    from strata.sources.documents import DocumentStore
    store = DocumentStore(spark)
    first = spark.createDataFrame([(1, 20240401), (2, 20240420)], "id int, dt int")
    store.replace_range(first, "c.detail", DayWindow("20240401", "20240421"))
    again = spark.createDataFrame([(3, "20240401")], "id int, dt string")
    out = store.replace_range(again, "c.detail", DayWindow("20240401", "20240402"))
    assert sorted((r.id, r.dt) for r in out.collect()) == [(2, "20240420"), (3, "20240401")]
