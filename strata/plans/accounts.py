"""Account reports: sets across the login log and the room log, games taken up
and given up, retention of new accounts, and the way to the first room.

The four set operations share one plan: tag each side's distinct non-NULL
uids, union, and aggregate per uid (one shuffle, map-side combined, so the
hot load-test account costs nothing extra).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import compare_item_sets
from strata.functions.dates import (DayWindow, elapsed_seconds, local_day_of_epoch_ms,
                                    wall_clock, wall_clock_of_epoch_ms)
from strata.operators import relational as rel
from strata.operators.graphs import connected
from strata.session import fresh_folder
from strata.sources.files import sql_over_global_view
from strata.sources.tables import Tables

MARCH = DayWindow("20240301", "20240401")
APRIL = DayWindow("20240401", "20240501")
#: Days after its first one on which an account's return is looked at.
RETENTION_DAYS = 30
#: What clients that can't read their device's id send.
NO_DEVICE = "000000000000"


def window_uids(df: DataFrame, window: DayWindow) -> DataFrame:
    return df.where(window.has_text("dt") & F.col("uid").isNotNull()).select("uid")


def _sides(spark: SparkSession, base_dir: str, window: DayWindow):
    t = Tables(spark, base_dir)
    return window_uids(t.login_detail, window), window_uids(t.room_activity, window)


def uid_set_union_job(spark: SparkSession, base_dir: str, window: DayWindow = APRIL) -> DataFrame:
    return rel.set_union(*_sides(spark, base_dir, window), "uid")


def uid_set_intersect_job(spark: SparkSession, base_dir: str,
                          window: DayWindow = APRIL) -> DataFrame:
    return rel.set_intersect(*_sides(spark, base_dir, window), "uid")


def uid_set_except_job(spark: SparkSession, base_dir: str, window: DayWindow = APRIL) -> DataFrame:
    return rel.set_except(*_sides(spark, base_dir, window), "uid")


def uid_set_symmetric_difference_job(spark: SparkSession, base_dir: str,
                                     window: DayWindow = APRIL) -> DataFrame:
    return rel.set_symmetric_difference(*_sides(spark, base_dir, window), "uid")


def real_accounts(df: DataFrame) -> DataFrame:
    """Rows of a real account: an id of 0 stands for none."""
    return df.where(F.col("uid") != 0)


def account_game_changes(logins: DataFrame, before: DayWindow = MARCH,
                         after: DayWindow = APRIL) -> DataFrame:
    """Per account, the games of both windows, of the later one only and of the
    earlier one only, each sorted.  The sets are combined before the shuffle,
    so an account costs as much as it has games, not logins."""
    def games(window: DayWindow) -> F.Column:
        return F.collect_set(F.when(window.has_int("date"), F.col("game")))

    played = (real_accounts(logins)
              .where(F.col("game").isNotNull()
                     & (before.has_int("date") | after.has_int("date")))
              .groupBy("uid").agg(games(before).alias("old"), games(after).alias("new")))
    later = compare_item_sets(F.col("old"), F.col("new"))
    earlier = compare_item_sets(F.col("new"), F.col("old"))
    return played.select("uid", later["shared"].alias("kept"), later["only_in_b"].alias("gained"),
                         earlier["only_in_b"].alias("lost"))


def new_account_retention(logins: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Per day of first logins and per following day, how many of its accounts
    came back on exactly that day.  Pairs beyond the last day of the log are
    left out; days on which nobody came back are kept."""
    day = wall_clock(F.col("date"), F.lit(0)).cast("date")
    active = (real_accounts(logins).select("uid", day.alias("day")).where("day IS NOT NULL")
              .groupBy("uid").agg(F.collect_set("day").alias("days"))
              .select("days", F.array_min("days").alias("first")))
    cohorts = active.groupBy("first").agg(F.count(F.lit(1)).alias("new_accounts"),
                                          F.max(F.array_max("days")).alias("last"))
    # one row for each calendar day: a single partition holds them
    end = F.max("last").over(Window.partitionBy())
    grid = (cohorts.withColumn("end", end)
            .withColumn("day_no", F.explode(F.sequence(F.lit(1), F.lit(days))))
            .where(F.date_add("first", F.col("day_no")) <= F.col("end")))
    returned = (active.select("first", F.explode("days").alias("day"))
                .select("first", F.date_diff("day", "first").alias("day_no"))
                .where(F.col("day_no").between(1, days))
                .groupBy("first", "day_no").agg(F.count(F.lit(1)).alias("returned")))
    back = F.coalesce("returned", F.lit(0)).cast("long")
    return grid.join(returned, ["first", "day_no"], "left").select(
        F.date_format("first", "yyyyMMdd").cast("int").alias("first_day"), "day_no",
        "new_accounts", back.alias("returned"), (back / F.col("new_accounts")).alias("rate"))


def room_activation_lag(logins: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per account that ever logged in, its first login, its first entry into a
    play-together room (NULL if none) and the seconds between them."""
    def first(df: DataFrame, name: str) -> DataFrame:
        return (real_accounts(df).select("uid", wall_clock(F.col("date"), F.col("time")).alias("at"))
                .where("at IS NOT NULL").groupBy("uid").agg(F.min("at").alias(name)))

    return (first(logins, "first_login").join(first(rooms, "first_room"), "uid", "left")
            .withColumn("lag_seconds", elapsed_seconds("first_login", "first_room").cast("long")))


def calendar_day(date: str) -> F.Column:
    """A ``yyyyMMdd`` number as a date; NULL if there is no such day."""
    return wall_clock(F.col(date), F.lit(0)).cast("date")


def active_accounts_trend(logins: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per day with activity, the accounts active that day and in the 7 and 30 days
    ending with it.

    An active day counts an account until its span ends or its next active day takes
    over.  These starts and ends are added up by day, so no account is repeated for
    every day of a span, and the running sums are over one row for each day.
    """
    seen = real_accounts(logins).select("uid", "date").union(real_accounts(rooms).select("uid", "date"))
    days = (seen.select("uid", calendar_day("date").alias("day")).where("day IS NOT NULL").distinct()
            .withColumn("next", F.lead("day").over(Window.partitionBy("uid").orderBy("day"))))
    change = lambda at, day, week, month: F.struct(
        at.alias("at"), *[F.lit(n).cast("long").alias(c) for c, n in
                          (("day", day), ("week", week), ("month", month))])
    end = lambda n: F.least(F.date_add("day", n), "next")
    changes = days.select(F.inline(F.array(change(F.col("day"), 1, 1, 1), change(end(7), 0, -1, 0),
                                           change(end(30), 0, 0, -1))))
    daily = changes.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("day", "week", "month")])
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("at", "day", F.sum("week").over(so_far).alias("weekly"),
                        F.sum("month").over(so_far).alias("monthly")).where("day > 0").select(
        F.date_format("at", "yyyyMMdd").cast("int").alias("day"), F.col("day").alias("daily"),
        "weekly", "monthly", (F.col("day") / F.col("monthly")).alias("stickiness"))


def room_reload_horizon(rooms: DataFrame) -> DataFrame:
    """Per day of entry and days until their last update, how many room entries were
    updated then, the share settled by then, and the latest update."""
    entries = rooms.distinct().where("updatets IS NOT NULL").withColumn(
        "day", calendar_day("date")).where("day IS NOT NULL")
    late = F.date_diff(local_day_of_epoch_ms("updatets"), "day")
    counted = entries.groupBy("date", late.alias("days_late")).agg(
        F.count(F.lit(1)).alias("entries"), F.max("updatets").alias("last"))
    of_day = Window.partitionBy("date")
    so_far = of_day.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select("date", "days_late", "entries", (
        F.sum("entries").over(so_far) / F.sum("entries").over(of_day)).alias("settled"),
        wall_clock_of_epoch_ms("last").alias("last_update"))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """``uid, group_id, accounts`` for each account that shared a device with another.

    Two accounts are linked by a login from one device on one day, and all accounts that a
    chain of links joins are one group, named for its least account.  Each account of a
    device's day is linked to the least one only, so a device in a hall with thousands of
    accounts costs a row for each, not for each pair.
    """
    device = F.when(~F.col("hardid").isin("", NO_DEVICE), F.concat_ws(":", "date", "hardid"))
    seen = (real_accounts(logins).where("date IS NOT NULL").select("uid", device.alias("device"))
            .where("device IS NOT NULL").distinct())
    least = seen.groupBy("device").agg(F.min("uid").alias("least"))
    links = rel.join_summary(seen, least, "device", "inner").select(
        F.col("uid").alias("a"), F.col("least").alias("b"))
    groups = connected(links)
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    return rel.join_summary(groups, sizes, "root", "inner").select(
        F.col("id").alias("uid"), F.col("root").alias("group_id"), "accounts")


def linked_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return linked_accounts(Tables(spark, base_dir).login_detail)


def active_accounts_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the trend, publish it as a view of the application, and return the view as
    another session reads it."""
    t, folder = Tables(spark, base_dir), fresh_folder(spark, "active-accounts")
    active_accounts_trend(t.login_detail, t.room_activity).write.parquet(folder)
    return sql_over_global_view(spark.read.parquet(folder), "active_accounts_trend",
                                "SELECT * FROM global_temp.active_accounts_trend")


def room_reload_horizon_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return room_reload_horizon(Tables(spark, base_dir).room_activity)


def account_game_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_game_changes(Tables(spark, base_dir).login_detail)


def new_account_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_account_retention(Tables(spark, base_dir).login_detail)


def room_activation_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return room_activation_lag(t.login_detail, t.room_activity)


# The reports stated in DuckDB SQL, used by the tests.
_A_SQL = ("SELECT DISTINCT uid FROM login_detail "
          "WHERE dt >= '20240401' AND dt < '20240501' AND uid IS NOT NULL")
_B_SQL = ("SELECT DISTINCT uid FROM room_activity "
          "WHERE dt >= '20240401' AND dt < '20240501' AND uid IS NOT NULL")
UID_SET_UNION_SQL = f"{_A_SQL} UNION {_B_SQL}"
UID_SET_INTERSECT_SQL = f"{_A_SQL} INTERSECT {_B_SQL}"
UID_SET_EXCEPT_SQL = f"{_A_SQL} EXCEPT {_B_SQL}"
UID_SET_SYMMETRIC_DIFFERENCE_SQL = (f"({_A_SQL} EXCEPT {_B_SQL}) UNION "
                                    f"({_B_SQL} EXCEPT {_A_SQL})")

ACCOUNT_GAME_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT uid, game, "date" < 20240401 AS old FROM login_detail
           WHERE uid <> 0 AND game IS NOT NULL AND "date" >= 20240301 AND "date" < 20240501),
g AS (SELECT uid, game, bool_or(old) AS o, bool_or(NOT old) AS n FROM l GROUP BY ALL)
SELECT uid, coalesce(list(game ORDER BY game) FILTER (o AND n), []) AS kept,
       coalesce(list(game ORDER BY game) FILTER (n AND NOT o), []) AS gained,
       coalesce(list(game ORDER BY game) FILTER (o AND NOT n), []) AS lost
FROM g GROUP BY uid
"""

NEW_ACCOUNT_RETENTION_SQL = """
WITH l AS (SELECT DISTINCT uid, CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) AS d
           FROM login_detail WHERE uid <> 0 AND "date" BETWEEN 10000101 AND 99991231),
a AS (SELECT uid, min(d) AS f FROM l WHERE d IS NOT NULL GROUP BY uid),
c AS (SELECT f, count(*) AS n FROM a GROUP BY f),
g AS (SELECT f, n, CAST(k AS INTEGER) AS k FROM c, range(1, 31) r(k)
      WHERE f + CAST(k AS INTEGER) <= (SELECT max(d) FROM l))
SELECT CAST(strftime(g.f, '%Y%m%d') AS INTEGER) AS first_day, g.k AS day_no, g.n AS new_accounts,
       count(l.uid) AS returned, count(l.uid) / CAST(g.n AS DOUBLE) AS rate
FROM g LEFT JOIN a ON a.f = g.f LEFT JOIN l ON l.uid = a.uid AND l.d = g.f + g.k
GROUP BY g.f, g.k, g.n
"""


def _first_instant_sql(table: str) -> str:
    return f"""SELECT uid, min(try_strptime(CAST("date" AS VARCHAR) || lpad(CAST("time" AS VARCHAR), 6, '0'),
                       '%Y%m%d%H%M%S')) AS instant
FROM {table} WHERE uid <> 0 AND "date" BETWEEN 10000101 AND 99991231
  AND "time" BETWEEN 0 AND 235959 GROUP BY uid HAVING instant IS NOT NULL"""


ROOM_ACTIVATION_LAG_SQL = f"""
SELECT l.uid, l.instant AS first_login, r.instant AS first_room,
       date_diff('second', l.instant, r.instant) AS lag_seconds
FROM ({_first_instant_sql("login_detail")}) l
LEFT JOIN ({_first_instant_sql("room_activity")}) r ON r.uid = l.uid
"""

_DAY = "TRY_CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)"

ACTIVE_ACCOUNTS_TREND_SQL = f"""
WITH a AS (SELECT DISTINCT uid, {_DAY} AS d FROM
             (SELECT uid, date FROM login_detail UNION ALL SELECT uid, date FROM room_activity)
           WHERE uid IS NOT NULL AND uid <> 0 AND length(CAST(date AS VARCHAR)) = 8),
c AS (SELECT DISTINCT d FROM a WHERE d IS NOT NULL),
n AS (SELECT c.d, count(DISTINCT uid) FILTER (WHERE a.d = c.d) AS daily,
             count(DISTINCT uid) FILTER (WHERE a.d > c.d - 7) AS weekly, count(DISTINCT uid) AS monthly
      FROM c JOIN a ON a.d <= c.d AND a.d > c.d - 30 GROUP BY c.d)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS day, daily, weekly, monthly,
       daily / monthly AS stickiness FROM n
"""

ROOM_RELOAD_HORIZON_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM room_activity
           WHERE updatets IS NOT NULL AND length(CAST(date AS VARCHAR)) = 8),
u AS (SELECT date, {_DAY} AS d, make_timestamp((updatets + 28800000) * 1000) AS t FROM e),
n AS (SELECT date, CAST(CAST(t AS DATE) - d AS INTEGER) AS days_late, count(*) AS entries,
             max(t) AS last_update FROM u WHERE d IS NOT NULL GROUP BY ALL)
SELECT date, days_late, entries, sum(entries) OVER (PARTITION BY date ORDER BY days_late)
       / sum(entries) OVER (PARTITION BY date) AS settled, last_update FROM n
"""
