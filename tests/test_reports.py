"""Reconciliation, retail and recommender jobs against their SQL statements."""

import pytest

from strata.plans import recommend, reconcile, retail
from tests.conftest import assert_same_rows

CASES = [
    (reconcile.count_updated_by_day_job, reconcile.COUNT_UPDATED_BY_DAY_SQL),
    (reconcile.count_combined_updated_job, reconcile.COUNT_COMBINED_UPDATED_SQL),
    (reconcile.count_business_date_job, reconcile.COUNT_BUSINESS_DATE_SQL),
    (reconcile.count_snapshot_job, reconcile.COUNT_SNAPSHOT_SQL),
    (reconcile.update_count_ledger_job, reconcile.UPDATE_COUNT_LEDGER_SQL),
    (reconcile.reconcile_daily_job, reconcile.RECONCILE_DAILY_SQL),
    (reconcile.reconcile_month_to_date_job, reconcile.RECONCILE_MONTH_TO_DATE_SQL),
    (reconcile.reconcile_direct_job, reconcile.RECONCILE_DIRECT_SQL),
    (reconcile.reconcile_manifest_job, reconcile.RECONCILE_MANIFEST_SQL),
    (reconcile.reconcile_alerts_job, reconcile.RECONCILE_ALERTS_SQL),
    (retail.new_users_report_job, retail.NEW_USERS_REPORT_SQL),
    (retail.daily_sales_report_job, retail.DAILY_SALES_REPORT_SQL),
    (retail.category_share_job, retail.CATEGORY_SHARE_SQL),
    (retail.top_regions_job, retail.TOP_REGIONS_SQL),
    (retail.consolidate_order_lines_job, retail.CONSOLIDATE_ORDER_LINES_SQL),
    (retail.price_baskets_job, retail.PRICE_BASKETS_SQL),
    (retail.member_discount_job, retail.MEMBER_DISCOUNT_SQL),
    (retail.member_enrolment_job, retail.MEMBER_ENROLMENT_SQL),
    (retail.basket_log_job, retail.BASKET_LOG_SQL),
    (retail.basket_files_daily_sales_job, retail.BASKET_FILES_DAILY_SALES_SQL),
    (recommend.user_pair_overlap_job, recommend.USER_PAIR_OVERLAP_SQL),
    (recommend.recommend_from_neighbour_job, recommend.RECOMMEND_FROM_NEIGHBOUR_SQL),
    (recommend.recommend_one_item_job, recommend.RECOMMEND_ONE_ITEM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)
