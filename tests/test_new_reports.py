"""Account, device, crash, balance and screening reports against their SQL."""

import pytest

from strata.plans import accounts, first_seen, logs, mart_jobs, marts, screening
from strata.streaming import jobs as streaming
from tests.conftest import assert_same_rows

CASES = [
    (first_seen.device_attribute_history_job, first_seen.DEVICE_ATTRIBUTE_HISTORY_SQL),
    (accounts.account_game_changes_job, accounts.ACCOUNT_GAME_CHANGES_SQL),
    (accounts.new_account_retention_job, accounts.NEW_ACCOUNT_RETENTION_SQL),
    (accounts.room_activation_lag_job, accounts.ROOM_ACTIVATION_LAG_SQL),
    (streaming.client_crash_rate_job, logs.CLIENT_CRASH_RATE_SQL),
    (screening.screen_revenue_feeds_job, screening.SCREEN_REVENUE_FEEDS_SQL),
    (mart_jobs.game_daily_balance, marts.GAME_DAILY_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)


def test_account_that_changes_games(spark):
    rows = [(1, 7, 20240305), (1, 7, 20240402), (1, 9, 20240402), (1, 8, 20240331),
            (2, None, 20240402), (0, 7, 20240402), (3, 5, 20240501)]
    logins = spark.createDataFrame(rows, "uid bigint, game int, date int")
    got = [tuple(r) for r in accounts.account_game_changes(logins).collect()]
    assert got == [(1, [7], [9], [8])]


def test_retention_keeps_days_without_returns(spark):
    logins = spark.createDataFrame(
        [(1, 20240228), (1, 20240301), (1, 20240301), (2, 20240228), (3, 20240231)],
        "uid bigint, date int")
    got = sorted(tuple(r) for r in accounts.new_account_retention(logins).collect())
    assert got == [(20240228, 1, 2, 0, 0.0), (20240228, 2, 2, 1, 0.5)]
