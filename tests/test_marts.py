"""Revenue marts against their SQL statements, plus the conservation laws."""

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.plans import mart_jobs, marts
from strata.sources.tables import Tables
from tests.conftest import assert_same_rows

CASES = [
    ("voucher_spend_detail", marts.VOUCHER_SPEND_DETAIL_SQL),
    ("voucher_spend_brief", marts.VOUCHER_SPEND_BRIEF_SQL),
    ("silver_flow_detail", marts.SILVER_FLOW_DETAIL_SQL),
    ("silver_flow_brief", marts.SILVER_FLOW_BRIEF_SQL),
    ("coupon_spend_detail", marts.COUPON_SPEND_DETAIL_SQL),
    ("coupon_spend_brief", marts.COUPON_SPEND_BRIEF_SQL),
    ("props_income_detail", marts.PROPS_INCOME_DETAIL_SQL),
    ("props_income_brief", marts.PROPS_INCOME_BRIEF_SQL),
    ("props_income_serving", marts.PROPS_INCOME_SERVING_SQL),
    ("voucher_spend_serving", marts.VOUCHER_SPEND_SERVING_SQL),
    ("silver_flow_serving", marts.SILVER_FLOW_SERVING_SQL),
    ("coupon_spend_serving", marts.COUPON_SPEND_SERVING_SQL),
    ("cash_reward_spend_serving", marts.CASH_REWARD_SPEND_SERVING_SQL),
    ("common_props_spend_serving", marts.COMMON_PROPS_SPEND_SERVING_SQL),
    ("cash_reward_spend_detail", marts.CASH_REWARD_SPEND_DETAIL_SQL),
    ("cash_reward_spend_brief", marts.CASH_REWARD_SPEND_BRIEF_SQL),
    ("common_props_spend_detail", marts.COMMON_PROPS_SPEND_DETAIL_SQL),
    ("common_props_spend_brief", marts.COMMON_PROPS_SPEND_BRIEF_SQL),
    ("mart_consistency_audit", marts.MART_CONSISTENCY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_sql(spark, dataset, name, sql):
    folder, con = dataset
    assert_same_rows(getattr(mart_jobs, name)(spark, folder), con, sql)


def test_audit_holds(spark, sf_dir):
    rows = mart_jobs.mart_consistency_audit(spark, sf_dir).collect()
    assert len(rows) == 14
    assert all(r.holds for r in rows)


def test_relations_one_and_three_equal_source_total(spark, sf_dir):
    t = Tables(spark, sf_dir)
    w = DayWindow("20240401", "20240415")
    detail = marts.voucher_spend_detail(t.voucher_issues, t.enum_dict, w)
    got = detail.where(F.col("recom_game_relation").isin(1, 3)).agg(F.sum("giftcoupon_amount"))
    want = t.voucher_issues.where(w.has_text("dt")).agg(F.sum("num"))
    assert got.collect()[0][0] == want.collect()[0][0]


def test_rerun_changes_nothing(spark, sf_dir):
    from strata.sources.warehouse import Warehouse
    t = Tables(spark, sf_dir)
    w = mart_jobs.MART_WINDOW
    wh = Warehouse(spark)
    first = marts.run_mart("coupon_spend", t, w, wh).detail.collect()
    second = marts.run_mart("coupon_spend", t, w, wh).detail.collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
