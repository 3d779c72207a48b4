"""Linked accounts, referral influence, partner statements and return forecasts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from strata.operators.graphs import connected, influence
from strata.plans import accounts, forecast


def groups_by_search(rows):
    """Groups of accounts by walking from account to device and back."""
    of_device, of_account = defaultdict(set), defaultdict(set)
    for uid, hardid, date in rows:
        if uid and hardid not in (None, "", "000000000000") and date is not None:
            of_device[hardid, date].add(uid)
            of_account[uid].add((hardid, date))
    out, done = set(), set()
    for start in sorted(of_account):
        group, todo = set(), [start]
        while todo:
            uid = todo.pop()
            if uid not in group:
                group.add(uid)
                todo.extend(v for d in of_account[uid] for v in of_device[d] if v not in group)
                for d in of_account[uid]:
                    of_device[d] = {uid}
        if start not in done and len(group) > 1:
            out |= {(uid, min(group), len(group)) for uid in group}
        done |= group
    return out


def test_linked_accounts(spark, dataset):
    folder, con = dataset
    want = groups_by_search(con.execute("SELECT DISTINCT uid, hardid, date FROM login_detail").fetchall())
    got = list(map(tuple, accounts.linked_accounts_job(spark, folder).collect()))
    assert len(got) == len(want) and set(got) == want


def test_links_need_one_device_on_one_day(spark):
    rows = [(5, "A", 20240401), (3, "A", 20240401), (3, "B", 20240402), (9, "B", 20240402),
            (1, "A", 20240403), (2, "a", 20240401), (0, "A", 20240401), (None, "A", 20240401),
            (7, "", 20240401), (8, "", 20240401), (7, "000000000000", 20240401),
            (8, "000000000000", 20240401), (7, "C", None), (8, "C", None), (5, "A", 20240401)]
    logins = spark.createDataFrame(rows, "uid long, hardid string, date int")
    assert {tuple(r) for r in accounts.linked_accounts(logins).collect()} == {
        (3, 3, 3), (5, 3, 3), (9, 3, 3)}
    assert accounts.linked_accounts(logins.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    roots = {r["id"]: r["root"] for r in connected(edges).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}
    order = np.random.default_rng(8).permutation(10_000).tolist()  # ids in random order
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    found = connected(links)
    assert found.count() == 10_000 and found.where("root <> 0").isEmpty()


def solved(weights: dict[tuple[int, int], int]) -> dict[int, float]:
    """The influence scores as the solution of their equations."""
    ids = sorted({i for pair in weights for i in pair})
    n, at = len(ids), {g: k for k, g in enumerate(ids)}
    passed = np.zeros((n, n))
    for (source, target), w in weights.items():
        passed[at[source], at[target]] = w
    total = passed.sum(0)
    passed = np.where(total > 0, passed / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("weights", [
    {(1, 2): 1}, {(1, 2): 3, (2, 1): 1}, {(1, 2): 1, (2, 3): 4, (5, 3): 2, (3, 1): 1, (7, 8): 1}])
def test_influence_solves_its_equations(spark, weights):
    links = spark.createDataFrame([(*pair, w) for pair, w in weights.items()],
                                  "source int, target int, weight long")
    assert dict(map(tuple, influence(links).collect())) == pytest.approx(solved(weights), abs=1e-9)


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([], "source int, target int, weight long")).count() == 0


def test_forecast_ranks_returning_accounts_higher(spark, data_root):
    logins = spark.read.parquet(f"{data_root}/sf0.1/login_detail.parquet")
    rows = forecast.account_return_forecast(logins).toPandas()
    assert rows["uid"].is_unique and rows["score"].between(0, 1).all()
    rank, back = rows["score"].rank(), rows["returned"]
    n, m = back.sum(), (~back).sum()
    assert (rank[back].sum() - n * (n + 1) / 2) / (n * m) > 0.65
    before = forecast.account_return_forecast(logins.where("date < 20240501")).toPandas()
    assert not before["returned"].any()
    assert dict(zip(before["uid"], before["score"], strict=True)) == dict(
        zip(rows["uid"], rows["score"], strict=True))


@pytest.mark.parametrize("rows, scores", [
    ([], {}), ([(1, 20240430), (0, 20240430), (None, 20240402), (2, 20240501)], {1: 0.5})])
def test_forecast_with_nothing_to_learn_from(spark, rows, scores):
    logins = spark.createDataFrame(rows, "uid long, date int")
    assert {r["uid"]: r["score"] for r in forecast.account_return_forecast(logins).collect()} == scores
