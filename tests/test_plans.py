"""Physical plans: filters reach the scan, the fact is scanned once,
dictionaries are broadcast, and no Python runs per row."""

from __future__ import annotations

import pytest

from strata.plans import first_seen, logs, marts, recommend, retail
from strata.plans.mart_jobs import MART_WINDOW
from strata.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def detail(spark, sf_dir, name):
    return marts.build_detail(name, Tables(spark, sf_dir), MART_WINDOW)


@pytest.mark.parametrize("name,fact", [("voucher_spend", "voucher_issues"),
                                       ("silver_flow", "silver_ledger"),
                                       ("coupon_spend", "coupon_ops"),
                                       ("cash_reward_spend", "reward_grants")])
def test_mart_scans_fact_once_with_pushed_window(spark, sf_dir, name, fact):
    plan = plan_text(detail(spark, sf_dir, name))
    fact_scans = [s for s in plan.split("FileScan parquet") if f"/{fact}.parquet" in s]
    assert len(fact_scans) == 1
    assert "dt" in fact_scans[0].split("PushedFilters: [")[1].split("]")[0]
    assert "BroadcastHashJoin" in plan


def test_month_table_prunes_to_touched_months(spark, sf_dir):
    plan = plan_text(detail(spark, sf_dir, "coupon_spend"))
    scan = [s for s in plan.split("FileScan parquet") if "/coupon_ops.parquet" in s][0]
    assert "EqualTo(dt,202404)" in scan or "In(dt, [202404])" in scan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(detail(spark, sf_dir, "voucher_spend"))
    scan = [s for s in plan.split("FileScan parquet") if "/voucher_issues.parquet" in s][0]
    read_schema = scan.split("ReadSchema: ")[1].split("\n")[0]
    assert "voucher_id" not in read_schema


def test_no_python_per_row(spark, sf_dir):
    t = Tables(spark, sf_dir)
    frames = [detail(spark, sf_dir, n) for n in marts.MARTS]
    frames += [first_seen.partner_user_candidates(first_seen.login_base(t.login_detail),
                                                  t.game_catalog, first_seen.FIRST_RUN),
               first_seen.room_candidates(t.room_activity),
               logs.decode_telemetry(t.log_messages), logs.word_count(t.documents),
               logs.delivery_lag(t.log_messages),
               recommend.recommend_one_item(t.orders, t.lineitem),
               retail.basket_records(t.orders, t.lineitem)]
    for df in frames:
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_first_row_per_key_combines_map_side(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = plan_text(first_seen.room_candidates(t.room_activity))
    # a partial aggregate sits below the shuffle: hot keys are pre-combined
    lower = plan.split("Exchange hashpartitioning")[1]
    assert "Aggregate" in lower
