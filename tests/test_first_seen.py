"""First-seen tables against their SQL statements, and the window laws."""

import pytest

from strata.functions.dates import DayWindow
from strata.plans import accounts, first_seen
from strata.sources.tables import Tables
from strata.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows

CASES = [
    (first_seen.first_login_base_job, first_seen.FIRST_LOGIN_BASE_SQL),
    (first_seen.first_login_bundle_device_job, first_seen.FIRST_LOGIN_BUNDLE_DEVICE_SQL),
    (first_seen.first_login_bundle_user_job, first_seen.FIRST_LOGIN_BUNDLE_USER_SQL),
    (first_seen.first_login_platform_user_job, first_seen.FIRST_LOGIN_PLATFORM_USER_SQL),
    (first_seen.first_login_partner_user_job, first_seen.FIRST_LOGIN_PARTNER_USER_SQL),
    (first_seen.first_login_partner_user_app_job, first_seen.FIRST_LOGIN_PARTNER_USER_APP_SQL),
    (first_seen.first_login_platform_user_game_job,
     first_seen.FIRST_LOGIN_PLATFORM_USER_GAME_SQL),
    (first_seen.first_room_activity_job, first_seen.FIRST_ROOM_ACTIVITY_SQL),
    (accounts.uid_set_union_job, accounts.UID_SET_UNION_SQL),
    (accounts.uid_set_intersect_job, accounts.UID_SET_INTERSECT_SQL),
    (accounts.uid_set_except_job, accounts.UID_SET_EXCEPT_SQL),
    (accounts.uid_set_symmetric_difference_job, accounts.UID_SET_SYMMETRIC_DIFFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)


def test_base_rerun_leaves_target_unchanged(spark, sf_dir):
    t = Tables(spark, sf_dir)
    wh = Warehouse(spark)
    w = DayWindow("20240305", "20240312")
    first = sorted(map(repr, first_seen.run_first_login_base(t.login_detail, w, wh).collect()))
    again = sorted(map(repr, first_seen.run_first_login_base(t.login_detail, w, wh).collect()))
    assert first == again


def test_room_table_independent_of_windows(spark, sf_dir):
    one = first_seen.first_room_activity_job(spark, sf_dir, (DayWindow("20240301", "20240610"),))
    two = first_seen.first_room_activity_job(spark, sf_dir)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))


def test_base_day_by_day_equals_one_window(spark, sf_dir):
    """Readers take the least instant per key; built day by day or in one
    window, every key (NULL matching '') ends with the same least instant."""
    from pyspark.sql import functions as F
    t = Tables(spark, sf_dir)
    week = DayWindow("20240310", "20240317")
    daily, whole = Warehouse(spark), Warehouse(spark)
    for day in week.days():
        nxt = DayWindow(day, str(int(day) + 1))
        by_day = first_seen.run_first_login_base(t.login_detail, nxt, daily)
    at_once = first_seen.run_first_login_base(t.login_detail, week, whole)

    def least(df):
        key = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in first_seen.LOGIN_TEXT_KEY
               else F.col(c) for c in first_seen.LOGIN_KEY]
        return sorted(map(repr, df.select(*key, "datetimes").groupBy(*first_seen.LOGIN_KEY)
                          .agg(F.min("datetimes")).collect()))

    assert least(by_day) == least(at_once)


def test_history_is_filtered_before_it_is_moved(spark, sf_dir, capsys):
    t = Tables(spark, sf_dir)
    night = first_seen.first_login_candidates(t.login_detail, DayWindow("20240410", "20240411"))
    history = first_seen.login_base(t.login_detail, DayWindow("20240401", "20240410"))
    first_seen.new_base_rows(night, history).explain()
    assert "bit_or" in capsys.readouterr().out


def test_nights_read_their_own_logins(spark):
    """Repeated, NULL and misspelt rows give the same table when the logins are read once."""
    row = lambda dt, time=1, uid=1, hardid="a", date=20240402: {
        **dict.fromkeys(first_seen.LOGIN_KEY), "uid": uid, "hardid": hardid, "date": date, "time": time, "dt": dt}
    rows = [row("20240401", 5), row("20240401", 5), row("20240401x", 3), row("20240401", 9_999_999, 2), row("20240402", 2),
            row("20240402", 4, 3, None), row("20240403", 3, 3, ""), row("20240403", 7, None), row("20240403", 7, 0), row(None, 7, 4),
            row("20240404", 7, 5), row("20240403", None, 6), row("20240403", 8, 1, "b", 20240331)]
    numbers = {c: "string" if c in first_seen.LOGIN_TEXT_KEY else "long" if c == "uid" else "int" for c in first_seen.LOGIN_KEY}
    schema = ", ".join(f"`{c}` {t}" for c, t in (numbers | {"date": "int", "time": "int", "dt": "string"}).items())
    logins, window = spark.createDataFrame(rows, schema), DayWindow("20240401", "20240404")
    stored = first_seen.nightly_candidates(logins, window)
    apart, at_once = Warehouse(spark), Warehouse(spark)
    for night in window.nights():
        want = first_seen.run_first_login_base(logins, night, apart)
        got = first_seen.run_first_login_base(logins, night, at_once, stored)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.count() == 6
    files = stored.where("night = '20240402'").select("uid")
    assert {f.split("night=")[1][:8] for f in files.inputFiles()} == {"20240401", "20240402", "20240403"}
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(night" in plan


def test_a_month_of_nights_reads_the_logins_once(spark, sf_dir, monkeypatch):
    read, candidates = [], first_seen.first_login_candidates
    monkeypatch.setattr(first_seen, "first_login_candidates",
                        lambda *given: read.append(given[1]) or candidates(*given))
    first_seen.first_login_base_job(spark, sf_dir, nightly=DayWindow("20240401", "20240404"))
    assert read == [DayWindow("20240401", "20240404")]
