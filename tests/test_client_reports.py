"""Crashes by game and accounts online, on the raw tables and on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import assert_same_rows

from strata.plans import clients, mart_jobs, marts

BUS = "topic string, value binary"


def telemetry(spark, events):
    """Client messages made up for the test."""
    return spark.createDataFrame([("pc_client_log", bytearray(json.dumps(e).encode())) for e in events], BUS)


@pytest.mark.parametrize("job, sql", [
    (clients.crashes_by_game_job, clients.CRASHES_BY_GAME_SQL),
    (clients.peak_online_accounts_job, clients.PEAK_ONLINE_ACCOUNTS_SQL)])
def test_reports_equal_their_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)


def test_a_crash_belongs_to_the_latest_login(spark):
    crash = lambda uid, time, **more: {"uid": uid, "date": 20240301, "time": time, "event": "crash", **more}
    messages = telemetry(spark, [crash(1, 100), crash(1, 100), crash(1, 100, number=2), crash(1, 300),
                                 crash(2, 50), crash(3, 100), crash(0, 100), crash(1, 999999),
                                 {"uid": 1, "date": 20240301, "time": 200, "event": "start"}])
    logins = spark.createDataFrame(
        [(1, 20240301, 100, 9), (1, 20240301, 100, 7), (1, 20240301, 100, None), (1, 20240301, 301, 8),
         (1, 20240229, 5, 5), (2, 20240301, 51, 7), (3, 20240301, 59, None), (3, 20240228, 1, 7)],
        "uid long, date int, time int, game int")
    games = spark.createDataFrame([(7, "Seven"), (7, "Seven")], "game_id int, game_name string")
    got = {tuple(r) for r in clients.crashes_by_game(messages, logins, games).collect()}
    assert got == {(7, "Seven", 3, 1), (None, None, 2, 2)}


def test_crash_messages_are_decoded_before_their_fields_are_filtered(spark, monkeypatch):
    crash = '{"uid": %d, "date": 20240301, "time": 100, "event": "%s"}'
    texts = [crash % (1, "crash"), crash % (2, r"\u0063rash"), crash % (3, r"cra\u0073\u0068"), crash % (4, "crashed"),
             crash % (5, "start"), crash % (6, "Crash"), "crash", None, '{"uid": 7, "event": "crash"}',
             '{"uid": null, "date": 20240301, "time": 100, "event": "crash"}']  # made up for the test
    messages = spark.createDataFrame([("pc_client_log", t and bytearray(t.encode())) for t in texts]
                                     + [("other", bytearray(texts[0].encode()))], BUS)
    found, latest_login = [], clients.latest_login
    monkeypatch.setattr(clients, "latest_login", lambda events, logins: (
        found.append(events), latest_login(events, logins))[1])
    logins = spark.createDataFrame([(1, 20240301, 100, 9)], "uid long, date int, time int, game int")
    games = spark.createDataFrame([], "game_id int, game_name string")
    got = {tuple(r) for r in clients.crashes_by_game(messages, logins, games).collect()}
    assert got == {(9, None, 1, 1), (None, None, 2, 2)}
    assert "parseJson" not in found[0]._jdf.queryExecution().optimizedPlan().toString()


def test_peak_of_overlapping_runs(spark):
    run = lambda uid, date, time, seconds: {"uid": uid, "date": date, "time": time, "duration": seconds}
    messages = telemetry(spark, [
        run(1, 20240302, 10, 20), run(1, 20240302, 10, 20), run(1, 20240302, 5, 600),  # across midnight
        run(2, 20240302, 10, 5), run(2, 20240302, 15, 5), run(3, 20240302, 100, 20), run(4, 20240305, 0, 90_000),
        run(5, 20240302, 10, 0), run(0, 20240302, 10, 9)])
    got = sorted(map(tuple, clients.peak_online_accounts(messages).collect()))
    day = lambda d, *t: dt.datetime(2024, 3, d, *t)
    assert got == [(20240301, 1, day(1, 23, 50, 5)), (20240302, 2, day(2, 0, 0, 5)),
                   (20240303, 1, day(3, 23)), (20240304, 1, day(4))]


def test_brief_documents_are_the_briefs(spark, sf_dir):
    found = mart_jobs.mart_brief_documents(spark, sf_dir)
    counts = {r["collection"]: r["count"] for r in found.groupBy("collection").count().collect()}
    briefs = {"voucher": mart_jobs.voucher_spend_brief, "rmb": mart_jobs.cash_reward_spend_brief}
    assert set(counts) == {f"{m.collection}.brief" for m in marts.MARTS.values()}
    for name, job in briefs.items():
        assert counts[f"{name}.brief"] == job(spark, sf_dir).count()
    vouchers = found.where("collection = 'voucher.brief'")
    assert vouchers.where("count IS NULL OR gameCode IS NULL OR value IS NOT NULL").isEmpty()
