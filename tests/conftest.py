"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection with every raw table registered as a view."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["login_detail", "room_activity", "mall_sales", "pay_orders", "reward_grants",
          "coupon_ops", "voucher_issues", "silver_ledger", "log_messages", "game_catalog",
          "enum_dict", "catalog_pages", "customer", "orders", "lineitem", "part", "nation",
          "region", "supplier", "events", "documents", "source_topics", "pages"]


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck(sf_dir)


_DUCKS: dict = {}


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request, data_root):
    """A test-data folder and a DuckDB connection over it: the regular
    small scale, and the small copy with NULLs, repeats and junk rows."""
    folder = str(data_root / request.param)
    if folder not in _DUCKS:
        _DUCKS[folder] = duck(folder)
    return folder, _DUCKS[folder]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result are equal as multisets."""
    cols = columns or df.columns
    got = bag(df.select(*cols).collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = bag(tuple(r[i] for i in idx) for r in res.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
