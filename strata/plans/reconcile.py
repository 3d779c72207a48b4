"""Reconciliation: source document counts against warehouse row counts.

Source counts land in a ledger keyed by ``(dataset, day)``.  Each dataset
has its own counting rule: documents *updated* that day (epoch-millisecond
stamp, local day at a fixed UTC offset, half-open so 23:59:59.500 counts),
documents whose *business date* is that day, a *combined* update count over
several collections, or a whole-collection *snapshot*.

Counting a range of days is one aggregation keyed by the derived day,
right-joined to a calendar spine so days without documents count 0; the
per-day loop of a scheduler becomes one distributed job.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import (DayWindow, calendar_spine, day_text, epoch_bounds,
                                    local_day_of_epoch_ms)
from strata.sources.tables import Tables
from strata.sources.warehouse import Warehouse

#: Zone of the source store's update stamps.
SOURCE_OFFSET = "+08:00"
#: Drift above this share of the source count is reported.
TOLERANCE = 0.01

COUNT_WINDOW = DayWindow("20240301", "20240610")


def _count_by_day(days: DataFrame, spine: DataFrame) -> DataFrame:
    """Right-join counted days onto the spine; missing days count 0."""
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("count"))
    out = spine.join(counts, "day", "left")
    return out.select(day_text("day").alias("day"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def updated_days(docs: DataFrame, window: DayWindow, stamp: str = "updatets",
                 offset: str = SOURCE_OFFSET) -> DataFrame:
    """One ``day`` per document updated within the window."""
    first, end = epoch_bounds(window, offset)
    return (docs.where((F.col(stamp) >= first) & (F.col(stamp) < end))
            .select(local_day_of_epoch_ms(stamp, offset).alias("day")))


def count_updated_by_day(spark: SparkSession, docs: DataFrame, window: DayWindow,
                         stamp: str = "updatets", offset: str = SOURCE_OFFSET) -> DataFrame:
    """Documents updated on each day of the window (0 on quiet days)."""
    spine = calendar_spine(spark, window)
    return _count_by_day(updated_days(docs, window, stamp, offset), spine)


def count_combined_updated(spark: SparkSession, sources: list[DataFrame],
                           window: DayWindow, stamp: str = "updatets",
                           offset: str = SOURCE_OFFSET) -> DataFrame:
    """Update counts of several collections added up as one dataset."""
    days = None
    for docs in sources:
        d = updated_days(docs, window, stamp, offset)
        days = d if days is None else days.unionByName(d)
    return _count_by_day(days, calendar_spine(spark, window))


def count_business_date(spark: SparkSession, docs: DataFrame, window: DayWindow,
                        date_col: str) -> DataFrame:
    """Documents whose integer business date (yyyyMMdd) is each day."""
    counts = (docs.where(window.has_int(date_col)).groupBy(F.col(date_col).alias("number"))
              .agg(F.count(F.lit(1)).alias("count")))
    days = calendar_spine(spark, window).select(day_text("day").alias("day"))
    # compared as numbers: an impossible date such as 20240431 equals no day
    return days.join(counts, F.col("day").cast("int") == F.col("number"), "left").select(
        "day", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def count_snapshot(docs: DataFrame, dataset: str, day: str) -> DataFrame:
    """The whole collection's size recorded under ``day``."""
    return docs.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(dataset).alias("dataset"), F.lit(day).alias("day"), "count")


# ---------------------------------------------------------------------------
# count ledger
# ---------------------------------------------------------------------------
LEDGER_TABLE = "count_ledger"


def ledger_counts(spark: SparkSession, t: Tables, window: DayWindow) -> DataFrame:
    """Counts for every dataset and day of the window, by each dataset's
    rule: room entries by update stamp, payments by business date, and the
    two together by update stamp.  Each source's stamps are counted once, and
    the counts go to every dataset that the source is part of."""
    def updated(docs: DataFrame, *datasets: str) -> DataFrame:
        counts = updated_days(docs, window).groupBy("day").agg(F.count(F.lit(1)).alias("count"))
        return counts.select(F.explode(F.array(*map(F.lit, datasets))).alias("dataset"),
                             "day", "count")

    counts = (updated(t.room_activity, "room_activity", "room_and_pay")
              .unionByName(updated(t.pay_orders, "room_and_pay"))
              .groupBy("dataset", "day").agg(F.sum("count").alias("count")))
    days = calendar_spine(spark, window).select(
        F.explode(F.array(F.lit("room_activity"), F.lit("room_and_pay"))).alias("dataset"), "day")
    by_stamp = days.join(counts, ["dataset", "day"], "left").select(
        "dataset", day_text("day").alias("day"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    by_date = count_business_date(spark, t.pay_orders, window, "paydate")
    return by_stamp.unionByName(by_date.select(F.lit("pay_orders").alias("dataset"), "day",
                                               "count"))


def upsert_ledger(updates: DataFrame, warehouse: Warehouse,
                  table: str = LEDGER_TABLE) -> DataFrame:
    """Replace ledger rows with the same ``(dataset, day)``, insert the rest.

    The ledger is partitioned by ``day``: the touched days' surviving rows
    are staged together with the updates, those partitions dropped and the
    staged rows appended, so untouched days are never rewritten.
    """
    warehouse.create_empty(table, updates.limit(0), ["day"])
    staged_updates = warehouse.stage(updates, f"{table}__updates")
    days = [r[0] for r in staged_updates.select("day").distinct().collect()]
    current = warehouse.read(table).where(F.col("day").isin(days))
    kept = current.join(staged_updates.select("dataset", "day"), ["dataset", "day"],
                        "left_anti")
    merged = warehouse.stage(kept.unionByName(staged_updates.select(*kept.columns)),
                             f"{table}__merged")
    warehouse.drop_partitions(table, "day", days)
    warehouse.append(merged, table, ["day"])
    return warehouse.read(table)


def update_count_ledger(spark: SparkSession, t: Tables, window: DayWindow,
                        warehouse: Warehouse) -> DataFrame:
    """Count every dataset for every day of the window and upsert."""
    return upsert_ledger(ledger_counts(spark, t, window), warehouse)


# ---------------------------------------------------------------------------
# checks
# ---------------------------------------------------------------------------
def drift_and_status(warehouse_count: Column, ledger_count: Column,
                     tolerance: float = TOLERANCE) -> tuple[Column, Column]:
    """Relative drift and status: 'missing' without a ledger count, 'ok'
    for 0 against 0, 'drift' for rows against 0, else by the tolerance."""
    drift = F.when(ledger_count > 0,
                   F.abs(warehouse_count - ledger_count).cast("double")
                   / ledger_count.cast("double"))
    status = (F.when(ledger_count.isNull(), F.lit("missing"))
              .when((ledger_count == 0) & (warehouse_count == 0), F.lit("ok"))
              .when(ledger_count == 0, F.lit("drift"))
              .when(drift > F.lit(tolerance), F.lit("drift"))
              .otherwise(F.lit("ok")))
    return drift, status


def partition_counts(table: DataFrame, column: str = "dt") -> DataFrame:
    return table.groupBy(F.col(column).alias("period")).agg(
        F.count(F.lit(1)).alias("warehouse_count"))


def reconcile_daily(spark: SparkSession, table: DataFrame, ledger: DataFrame,
                    dataset: str, window: DayWindow,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Each day's partition row count against the ledger's source count."""
    spine = calendar_spine(spark, window).select(day_text("day").alias("day"))
    wh = partition_counts(table.where(window.has_text("dt"))).withColumnRenamed("period", "day")
    led = (ledger.where(F.col("dataset") == F.lit(dataset))
           .select("day", F.col("count").alias("ledger_count")))
    j = spine.join(wh, "day", "left").join(led, "day", "left")
    wc = F.coalesce(F.col("warehouse_count"), F.lit(0)).cast("long")
    drift, status = drift_and_status(wc, F.col("ledger_count"), tolerance)
    return j.select("day", wc.alias("warehouse_count"),
                    F.col("ledger_count").cast("long").alias("ledger_count"),
                    drift.alias("drift"), status.alias("status"))


def reconcile_month_to_date(spark: SparkSession, table: DataFrame, ledger: DataFrame,
                            dataset: str, as_of_days: list[str],
                            tolerance: float = TOLERANCE) -> DataFrame:
    """A month partition's count against the ledger summed from the 1st of
    the month through each as-of day."""
    asof = spark.createDataFrame([(d, d[:6]) for d in as_of_days], "as_of string, month string")
    wh = partition_counts(table.where(F.col("dt").isin([d[:6] for d in as_of_days])))
    led = (ledger.where(F.col("dataset") == F.lit(dataset))
           .select(F.col("day").alias("l_day"), F.col("count").alias("l_count")))
    in_range = ((F.substring("l_day", 1, 6) == F.col("month"))
                & (F.col("l_day") <= F.col("as_of")))
    summed = (asof.join(led, in_range, "left")
              .groupBy("as_of", "month").agg(F.sum("l_count").alias("ledger_count")))
    j = summed.join(wh, summed["month"] == wh["period"], "left")
    wc = F.coalesce(F.col("warehouse_count"), F.lit(0)).cast("long")
    drift, status = drift_and_status(wc, F.col("ledger_count"), tolerance)
    return j.select("as_of", "month", wc.alias("warehouse_count"),
                    F.col("ledger_count").cast("long").alias("ledger_count"),
                    drift.alias("drift"), status.alias("status"))


def reconcile_direct(spark: SparkSession, table: DataFrame, docs: DataFrame,
                     window: DayWindow, stamp: str = "updatets",
                     offset: str = SOURCE_OFFSET) -> DataFrame:
    """Warehouse minus source per day, with no ledger in between."""
    src = count_updated_by_day(spark, docs, window, stamp, offset)
    wh = partition_counts(table.where(window.has_text("dt"))).withColumnRenamed("period", "day")
    j = src.join(wh, "day", "left")
    wc = F.coalesce(F.col("warehouse_count"), F.lit(0)).cast("long")
    return j.select("day", wc.alias("warehouse_count"),
                    F.col("count").alias("source_count"),
                    (wc - F.col("count")).alias("difference"))


@dataclass(frozen=True)
class ManifestEntry:
    table_name: str
    grain: str


def parse_manifest(lines: list[str]) -> list[ManifestEntry]:
    """``Name|day`` or ``Name|month`` lines; names are lower-cased into the
    table and ledger dataset name."""
    out = []
    for line in lines:
        name, grain = line.strip().split("|", 1)
        out.append(ManifestEntry(name.strip().lower(), grain.strip().lower()))
    return out


def reconcile_manifest(spark: SparkSession, t: Tables, ledger: DataFrame,
                       lines: list[str], check_day: str,
                       tolerance: float = TOLERANCE) -> DataFrame:
    """Run the daily or month-to-date check for each manifest table and
    union the results into one report (one plan, not a loop of actions)."""
    frames = []
    for entry in parse_manifest(lines):
        table = getattr(t, entry.table_name)
        if entry.grain == "day":
            nxt = (_dt.datetime.strptime(check_day, "%Y%m%d").date()
                   + _dt.timedelta(days=1)).strftime("%Y%m%d")
            r = reconcile_daily(spark, table, ledger, entry.table_name,
                                DayWindow(check_day, nxt), tolerance)
            period = F.col("day")
        else:
            r = reconcile_month_to_date(spark, table, ledger, entry.table_name,
                                        [check_day], tolerance)
            period = F.col("month")
        frames.append(r.select(F.lit(entry.table_name).alias("table_name"),
                               F.lit(entry.grain).alias("grain"), period.alias("period"),
                               "warehouse_count", "ledger_count", "drift", "status"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# runnable jobs over a folder of raw tables
# ---------------------------------------------------------------------------
SNAPSHOT_DAY = "20240531"
RERUN_DAY = "20240410"
DAILY_CHECK_WINDOW = DayWindow("20240225", "20240610")
MONTH_CHECK_DAYS = ["20240315", "20240331", "20240430", "20240531"]
MANIFEST = ["Room_Activity|day", "PAY_ORDERS|month"]
MANIFEST_CHECK_DAY = "20240430"


def count_updated_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_updated_by_day(spark, Tables(spark, base_dir).room_activity, COUNT_WINDOW)


def count_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_snapshot(Tables(spark, base_dir).room_activity, "room_activity",
                          SNAPSHOT_DAY)


def count_combined_updated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return count_combined_updated(spark, [t.room_activity, t.pay_orders], COUNT_WINDOW)


def count_business_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_business_date(spark, Tables(spark, base_dir).pay_orders, COUNT_WINDOW,
                               "paydate")


def build_ledger(spark: SparkSession, t: Tables, warehouse: Warehouse) -> DataFrame:
    """The ledger after a run over every day of the count window and one
    more run for a single day (which must change nothing)."""
    update_count_ledger(spark, t, COUNT_WINDOW, warehouse)
    nxt = (_dt.datetime.strptime(RERUN_DAY, "%Y%m%d").date()
           + _dt.timedelta(days=1)).strftime("%Y%m%d")
    ledger = update_count_ledger(spark, t, DayWindow(RERUN_DAY, nxt), warehouse)
    return ledger.select("dataset", "day", "count")


def update_count_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_ledger(spark, Tables(spark, base_dir), Warehouse(spark))


ALERTS_TABLE = "reconcile_alerts"


def run_daily_check(spark: SparkSession, t: Tables, warehouse: Warehouse) -> DataFrame:
    """The daily room-entry check; its days that are not 'ok' are also stored
    as the alerts table, which an operator is paged from."""
    ledger = build_ledger(spark, t, warehouse)
    report = warehouse.stage(reconcile_daily(spark, t.room_activity, ledger, "room_activity",
                                             DAILY_CHECK_WINDOW), "daily_check")
    warehouse.overwrite(alerts(report), ALERTS_TABLE)
    return report


def reconcile_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_check(spark, Tables(spark, base_dir), Warehouse(spark))


def reconcile_month_to_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ledger = build_ledger(spark, t, Warehouse(spark))
    return reconcile_month_to_date(spark, t.pay_orders, ledger, "pay_orders",
                                   MONTH_CHECK_DAYS)


def reconcile_direct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconcile_direct(spark, t.room_activity, t.room_activity, COUNT_WINDOW)


def reconcile_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    ledger = build_ledger(spark, t, Warehouse(spark))
    return reconcile_manifest(spark, t, ledger, MANIFEST, MANIFEST_CHECK_DAY)


def alerts(report: DataFrame) -> DataFrame:
    """The rows of a check report that need attention."""
    return report.where(F.col("status") != F.lit("ok"))


def reconcile_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days of the daily room-entry check that are not 'ok': drift
    above the tolerance, or no ledger count at all."""
    warehouse = Warehouse(spark)
    run_daily_check(spark, Tables(spark, base_dir), warehouse)
    return warehouse.read(ALERTS_TABLE)


# ---------------------------------------------------------------------------
# The checks stated in DuckDB SQL over the raw tables, used by the tests.
# ---------------------------------------------------------------------------
def _spine_sql(w: DayWindow) -> str:
    s, e = w.start, w.end
    return (f"SELECT strftime(d, '%Y%m%d') AS day FROM range("
            f"DATE '{s[:4]}-{s[4:6]}-{s[6:]}', DATE '{e[:4]}-{e[4:6]}-{e[6:]}', "
            f"INTERVAL 1 DAY) t(d)")


def _updated_sql(table: str) -> str:
    return (f"SELECT strftime(DATE '1970-01-01' + CAST(floor((updatets + 28800000) / 86400000.0)"
            f" AS INTEGER), '%Y%m%d') AS day FROM {table} WHERE updatets IS NOT NULL")


def _counted_sql(days_sql: str, w: DayWindow) -> str:
    return (f"SELECT s.day, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM ({_spine_sql(w)}) s "
            f"LEFT JOIN (SELECT day, count(*) AS n FROM ({days_sql}) x GROUP BY day) c "
            f"ON s.day = c.day")


COUNT_UPDATED_BY_DAY_SQL = _counted_sql(_updated_sql("room_activity"), COUNT_WINDOW)
COUNT_COMBINED_UPDATED_SQL = _counted_sql(
    f"{_updated_sql('room_activity')} UNION ALL {_updated_sql('pay_orders')}", COUNT_WINDOW)
COUNT_BUSINESS_DATE_SQL = _counted_sql(
    "SELECT CAST(paydate AS VARCHAR) AS day FROM pay_orders", COUNT_WINDOW)
COUNT_SNAPSHOT_SQL = ("SELECT 'room_activity' AS dataset, '20240531' AS day, "
                      "count(*) AS count FROM room_activity")
UPDATE_COUNT_LEDGER_SQL = (
    f"SELECT 'room_activity' AS dataset, day, count FROM ({COUNT_UPDATED_BY_DAY_SQL}) a "
    f"UNION ALL SELECT 'pay_orders', day, count FROM ({COUNT_BUSINESS_DATE_SQL}) b "
    f"UNION ALL SELECT 'room_and_pay', day, count FROM ({COUNT_COMBINED_UPDATED_SQL}) c")


def _status_sql(wc: str, lc: str) -> str:
    drift = f"CASE WHEN {lc} > 0 THEN abs({wc} - {lc}) / CAST({lc} AS DOUBLE) END"
    status = (f"CASE WHEN {lc} IS NULL THEN 'missing' WHEN {lc} = 0 AND {wc} = 0 THEN 'ok' "
              f"WHEN {lc} = 0 THEN 'drift' WHEN {drift} > 0.01 THEN 'drift' ELSE 'ok' END")
    return f"{drift} AS drift, {status} AS status"


def _daily_sql(table: str, dataset: str, w: DayWindow) -> str:
    return f"""
SELECT s.day, CAST(coalesce(wh.n, 0) AS BIGINT) AS warehouse_count,
       CAST(l.count AS BIGINT) AS ledger_count,
       {_status_sql('coalesce(wh.n, 0)', 'l.count')}
FROM ({_spine_sql(w)}) s
LEFT JOIN (SELECT dt, count(*) AS n FROM {table} GROUP BY dt) wh ON wh.dt = s.day
LEFT JOIN (SELECT day, count FROM ({UPDATE_COUNT_LEDGER_SQL}) x
           WHERE dataset = '{dataset}') l ON l.day = s.day"""


def _month_sql(table: str, dataset: str, as_of: list[str]) -> str:
    values = ", ".join(f"('{d}', '{d[:6]}')" for d in as_of)
    return f"""
WITH a(as_of, month) AS (VALUES {values}),
l AS (SELECT a.as_of, a.month, sum(x.count) AS lc FROM a
      LEFT JOIN (SELECT day, count FROM ({UPDATE_COUNT_LEDGER_SQL}) y
                 WHERE dataset = '{dataset}') x
        ON substr(x.day, 1, 6) = a.month AND x.day <= a.as_of
      GROUP BY a.as_of, a.month)
SELECT l.as_of, l.month, CAST(coalesce(wh.n, 0) AS BIGINT) AS warehouse_count,
       CAST(l.lc AS BIGINT) AS ledger_count, {_status_sql('coalesce(wh.n, 0)', 'l.lc')}
FROM l LEFT JOIN (SELECT dt, count(*) AS n FROM {table} GROUP BY dt) wh ON wh.dt = l.month"""


RECONCILE_DAILY_SQL = _daily_sql("room_activity", "room_activity", DAILY_CHECK_WINDOW)
RECONCILE_MONTH_TO_DATE_SQL = _month_sql("pay_orders", "pay_orders", MONTH_CHECK_DAYS)
RECONCILE_ALERTS_SQL = f"SELECT * FROM ({RECONCILE_DAILY_SQL}) r WHERE status <> 'ok'"
RECONCILE_DIRECT_SQL = f"""
SELECT c.day, CAST(coalesce(wh.n, 0) AS BIGINT) AS warehouse_count, c.count AS source_count,
       CAST(coalesce(wh.n, 0) - c.count AS BIGINT) AS difference
FROM ({COUNT_UPDATED_BY_DAY_SQL}) c
LEFT JOIN (SELECT dt, count(*) AS n FROM room_activity GROUP BY dt) wh ON wh.dt = c.day"""
RECONCILE_MANIFEST_SQL = f"""
SELECT 'room_activity' AS table_name, 'day' AS grain, day AS period, warehouse_count,
       ledger_count, drift, status
FROM ({_daily_sql('room_activity', 'room_activity', DayWindow('20240430', '20240501'))}) d
UNION ALL
SELECT 'pay_orders', 'month', month, warehouse_count, ledger_count, drift, status
FROM ({_month_sql('pay_orders', 'pay_orders', ['20240430'])}) m"""
