"""Hand-written cases for rules that ordinary rows seldom show."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.functions.jsonfields import json_path, typed_field, with_object
from strata.plans import marts, reconcile, retail
from strata.sources.warehouse import Warehouse


def test_only_complete_objects_are_parsed(spark):
    # payloads are broken on purpose
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, '{"a":1} x': False,
             '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False,
             '{"a":1,"a":2}': True, '{"b":{"c":1,"c":"x"}}': True, '{"a":1}}{': False, "3": False,
             '{"a":1}],[{"b":2}': False, '{"a":1},"v":{"b":2}': False, "": False, None: False}
    rows = spark.createDataFrame([(c,) for c in cases], "text string")
    parsed = with_object(rows, F.col("text"), "v")
    got = {r[0]: r[1] for r in parsed.select("text", F.col("v").isNotNull()).collect()}
    assert got == cases
    last = parsed.where("text = '{\"a\":1,\"a\":2}'").select(typed_field(F.col("v"), json_path("a"), "int"))
    assert last.first()[0] == 2


def test_prices_round_from_their_exact_value(spark):
    prices = {1.005: "1.00", 2.675: "2.67", 10.125: "10.13", 0.0: "0.00", 99999999.995: "100000000.00",
              7.0: "7.00"}
    rows = spark.createDataFrame([(p,) for p in prices], "p double")
    got = {r[0]: str(r[1]) for r in rows.select("p", retail.exact_cents(F.col("p"))).collect()}
    assert got == prices
    # every half cent below 10, and the doubles next to it
    near = [x for k in range(1, 2000, 2) for x in (k / 200, math.nextafter(k / 200, 0),
                                                   math.nextafter(k / 200, 11))]
    rows = spark.createDataFrame([(p,) for p in near], "p double")
    got = {r[0]: r[1] for r in rows.select("p", retail.exact_cents(F.col("p"))).collect()}
    assert got == {p: Decimal(p).quantize(Decimal("0.01"), ROUND_HALF_UP) for p in near}


def test_impossible_business_dates_count_nowhere(spark):
    rows = spark.createDataFrame([(20240430,), (20240431,), (20240501,), (None,)], "paydate int")
    got = reconcile.count_business_date(spark, rows, DayWindow("20240430", "20240502"), "paydate")
    assert sorted(map(tuple, got.collect())) == [("20240430", 1), ("20240501", 1)]


@pytest.mark.parametrize("mart, code", [("silver_flow", None), ("coupon_spend", None),
                                        ("cash_reward_spend", ""), ("common_props_spend", "")])
def test_published_values_stay_as_they_are(spark, mart, code):
    names = {"silver_flow": "silver_amount", "coupon_spend": "amount"}
    amount = names.get(mart, "item_amount")
    rows = spark.createDataFrame([(None, ""), (None, None)],
                                 f"{amount} long, from_app_code string")
    for c, kind in (("game_id", "int"), ("game_code", "string"), ("date", "int"),
                    ("package_type", "int"), ("from_app_id", "int"), ("os_type", "int"),
                    (marts.RELATION, "int"), ("dt", "string")):
        rows = rows.withColumn(c, F.lit(None).cast(kind))
    got = marts.MARTS[mart].serving(rows).collect()
    assert [r["fromAppCode"] for r in got] == ["", code]
    value = {"silver_flow": "silvers", "common_props_spend": "silvers"}.get(mart, "value")
    assert [r[value] for r in got] == [None, None] and got[0]["osType"] is None


def test_a_failed_load_leaves_the_old_rows(spark):
    warehouse = Warehouse(spark)
    window = DayWindow("20240401", "20240402")
    old = spark.createDataFrame([(1, "20240401")], "n int, dt string")
    warehouse.replace_partition_range(old, "kept_on_failure", window)
    bad = old.withColumn("n", F.raise_error(F.lit("broken input")).cast("int"))
    with pytest.raises(Exception, match="broken input"):
        warehouse.replace_partition_range(bad, "kept_on_failure", window)
    assert [r["n"] for r in warehouse.read("kept_on_failure").collect()] == [1]


def test_a_month_without_basket_files_has_no_rows(spark, tmp_path):
    record = spark.createDataFrame([(1, "u", 2.0, "a|b", 2, "20240105")], retail.BASKET_SCHEMA)
    retail.write_basket_log(record, str(tmp_path / "log"))
    assert retail.read_basket_log(spark, str(tmp_path / "log"), "202402").count() == 0
    assert retail.read_basket_log(spark, str(tmp_path / "log"), "202401").count() == 1
