"""Loads that replace or merge rows of partitioned tables while others read them."""

from __future__ import annotations

import threading

from conftest import assert_same_rows

from strata.functions.dates import DayWindow
from strata.plans import payments
from strata.sources.warehouse import Warehouse


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_reader_finds_old_or_new_rows_during_a_load(spark):
    warehouse, window = Warehouse(spark), DayWindow("20240401", "20240403")
    days = ["20240401", "20240402"]
    load = lambda n: warehouse.replace_partition_range(
        spark.createDataFrame([(n, d) for d in days], "n int, dt string"), "watched", window)
    load(0)
    seen, faults, done = [], [], threading.Event()

    def watch():
        while not done.is_set():
            try:
                seen.append(sorted((r["dt"], r["n"]) for r in warehouse.read("watched").collect()))
            except Exception as fault:
                faults.append(fault)

    reader = threading.Thread(target=watch)
    reader.start()
    try:
        for n in range(1, 5):
            load(n)
    finally:
        done.set()
        reader.join()
    assert not faults and len(seen) > 4
    assert all([d for d, _ in rows] == days for rows in seen)


def test_window_load_clears_days_and_keeps_others(spark):
    warehouse, window = Warehouse(spark), DayWindow("20240401", "20240404")
    make = lambda rows: spark.createDataFrame(rows, "dt string, n int")
    warehouse.replace_partition_range(make([("20240401", 1), ("20240402", 2), ("20240410", 3)]), "t", window)
    for _ in range(2):
        warehouse.replace_partition_range(make([("20240402", 5), ("20240403", 6), ("20240403", 6)]), "t", window)
    want = [(3, "20240410"), (5, "20240402"), (6, "20240403"), (6, "20240403")]
    assert rows_of(warehouse.read("t").select("n", "dt")) == want
    warehouse.append(make([("20240402", 7)]), "t", ["dt"])
    assert warehouse.read("t").where("dt = '20240402'").count() == 2
    warehouse.compact_partitions("t", "dt", ["20240402"])
    assert warehouse.read("t").where("dt = '20240402'").count() == 2
    warehouse.replace_partition_range(make([]), "t", window)
    assert rows_of(warehouse.read("t").select("n", "dt")) == [(3, "20240410")]


def test_merge_moves_a_row_to_its_new_month(spark):
    warehouse = Warehouse(spark)
    make = lambda rows: spark.createDataFrame(rows, "id long, price int, dt string")
    merge = lambda rows: warehouse.merge_by_key(make(rows), "m", ["id"])
    merge([(1, 10, "202403"), (2, 20, "202403"), (3, 30, "202404"), (4, 40, "202405")])
    files = lambda month: set(warehouse.read("m").where(f"dt = '{month}'").inputFiles())
    untouched = files("202405")
    for _ in range(2):
        merge([(1, 11, "202404"), (5, 50, "202404")])
        assert rows_of(warehouse.read("m").select("id", "price", "dt")) == [
            (1, 11, "202404"), (2, 20, "202403"), (3, 30, "202404"), (4, 40, "202405"), (5, 50, "202404")]
    merge([(2, 21, "202404")])
    assert warehouse.partition_values("m") == ["202404", "202405"]
    assert files("202405") == untouched
    merge([])
    assert warehouse.read("m").count() == 5


def test_nightly_payments_equal_one_run_over_the_month(spark, dataset):
    folder, con = dataset
    nightly = payments.land_changed_payments_job(spark, folder)
    assert_same_rows(nightly, con, payments.LAND_CHANGED_PAYMENTS_SQL)
    source = spark.read.parquet(f"{folder}/pay_orders.parquet")
    at_once = payments.land_changed(source, Warehouse(spark), payments.APRIL)
    assert_same_rows(at_once, con, payments.LAND_CHANGED_PAYMENTS_SQL, source.columns)
