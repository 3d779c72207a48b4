"""First-seen tables: the earliest login per user, device, app or game.

``first_login_base`` keeps, per 18-attribute login key, the earliest login
instant; it is extended window by window and every other table is built
from it.  *Full* jobs rebuild their table; *incremental* jobs drop the
window's partitions, compute the window's candidates, anti-join them
against what remains, stage them and append by ``dt``.

Instants are packed into a bigint ``yyyyMMddHHmmss`` for aggregation so
``min`` runs as a hash aggregate; the text form is produced at the edges.
Per-key "first row" choices are ``min`` over a struct led by the instant,
which Spark combines map-side -- the load-test account that holds a tenth
of all logins never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import (DayWindow, instant_date, instant_text,
                                    instant_time, pack_instant, padded_instant)
from strata.operators.keys import likely_in
from strata.operators.relational import first_by, null_safe_anti, rank_grouped
from strata.session import fresh_folder
from strata.sources.documents import DocumentStore
from strata.sources.tables import Tables
from strata.sources.warehouse import Warehouse

LOGIN_KEY = ["uid", "group", "app", "fromapp", "game", "channel", "promcode", "hardid",
             "sys", "gamecode", "datatype", "pkgtype", "fromappcode", "ostype",
             "jointdatafrom", "area_province", "area_city", "area_district"]
LOGIN_TEXT_KEY = ["hardid", "gamecode", "fromappcode", "area_province", "area_city",
                  "area_district"]

#: Business constants.
BUNDLE_APP = 3003
COLLECTION_PACKAGE = 1000
MOBILE_COPUBLISHING = "jointop_mobile"
PARTNER_PLATFORM = "jointop_partner"
#: Own platform groups, left out of partner-platform users.
OWN_GROUPS = (6, 66, 8, 88, 68, 69, 55, 56)
#: The same list for the per-game table, which keeps group 56.
OWN_GROUPS_PER_GAME = (6, 66, 8, 88, 68, 69, 55)
#: Play-together room groups.
ROOM_GROUPS = (6, 66, 8, 88)

#: Windows the incremental tables are run over by default.
HISTORY_WINDOW = DayWindow("20240301", "20240610")
FIRST_RUN = DayWindow("20240301", "20240401")
SECOND_RUN = DayWindow("20240325", "20240415")


# ---------------------------------------------------------------------------
# base table
# ---------------------------------------------------------------------------
def first_login_candidates(logins: DataFrame, window: DayWindow,
                           within: Sequence[str] = ()) -> DataFrame:
    """Per distinct login key in the window, its least instant (packed); with ``within``,
    for each value of those columns.

    Rows with NULL or 0 ``uid`` are junk.  NULL and '' are different key
    values here.  Repeated rows change nothing.
    """
    rows = logins.where(window.has_text("dt") & F.col("uid").isNotNull()
                        & (F.col("uid") != 0))
    return (rows.select(*within, *LOGIN_KEY, pack_instant("date", "time").alias("instant"))
            .groupBy(*within, *LOGIN_KEY).agg(F.min("instant").alias("instant")))


def nightly_candidates(logins: DataFrame, window: DayWindow) -> DataFrame:
    """:func:`first_login_candidates` of the run of each ``night`` in the window, stored by
    night: the logins are read once for all nights, and each run reads its own part.

    Dealing the logins by night and key lets one shuffle serve the grouping and the files.
    """
    days, dt = window.days(), F.col("dt")
    # a text between two days belongs to the earlier one's window
    night = F.when(dt.isin(days), dt).otherwise(F.array_max(F.filter(F.lit(days), lambda d: d <= dt)))
    dealt = (logins.where(window.has_text("dt")).withColumn("night", night)
             .repartitionByRange("night", *LOGIN_KEY))
    candidates = first_login_candidates(dealt, window, ["night"])
    folder = fresh_folder(logins.sparkSession, "nightly-candidates")
    candidates.write.partitionBy("night").parquet(folder)
    return logins.sparkSession.read.schema(candidates.schema).parquet(folder)


def base_rows(candidates: DataFrame) -> DataFrame:
    """Candidates in the base table's stored form."""
    return candidates.select(*LOGIN_KEY, instant_text("instant").alias("datetimes"),
                             F.substring(instant_text("instant"), 1, 8).alias("dt"))


def _matching_key() -> list[Column]:
    """Key used to compare with history: NULL equals NULL and, in text
    columns, NULL equals ''."""
    return [F.coalesce(F.col(c), F.lit("")).alias(c) if c in LOGIN_TEXT_KEY
            else F.col(c) for c in LOGIN_KEY]


def new_base_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates to append: the key is unseen in ``history``, or history's
    least instant for it is later than the candidate's.

    A filter of the candidates' keys goes over the history first, so that a night's
    run moves the rows that may matter to it and not the whole table."""
    hashed = lambda df: df.withColumn("key_hash", F.xxhash64(*_matching_key()))
    seen = (likely_in(hashed(history), hashed(candidates), "key_hash")
            .select(*_matching_key(), F.col("datetimes").cast("long").alias("seen_instant"))
            .groupBy(*LOGIN_KEY)
            .agg(F.min("seen_instant").alias("seen_instant"))
            .withColumn("seen", F.lit(True)))
    seen = seen.select(*[F.col(c).alias(f"h_{c}") for c in LOGIN_KEY],
                       "seen_instant", "seen")
    cand = candidates.select(*LOGIN_KEY, "instant", *[
        F.coalesce(F.col(c), F.lit("")).alias(f"m_{c}") if c in LOGIN_TEXT_KEY
        else F.col(c).alias(f"m_{c}") for c in LOGIN_KEY])
    cond = [cand[f"m_{c}"].eqNullSafe(seen[f"h_{c}"]) for c in LOGIN_KEY]
    joined = cand.join(seen, on=cond, how="left")
    keep = F.col("seen").isNull() | (F.col("seen_instant") > F.col("instant"))
    return joined.where(keep).select(*LOGIN_KEY, "instant")


BASE_TABLE = "first_login_base"


def run_first_login_base(logins: DataFrame, window: DayWindow, warehouse: Warehouse,
                         nightly: DataFrame | None = None) -> DataFrame:
    """One incremental window run of the base table; returns the table.

    A night's run takes its candidates from ``nightly``, if :func:`nightly_candidates`
    has stored them."""
    if nightly is None:
        staged = warehouse.stage(first_login_candidates(logins, window),
                                 "first_login_base_stage")
    else:
        staged = nightly.where(F.col("night") == window.start).drop("night")
    empty = base_rows(staged.limit(0))
    warehouse.create_empty(BASE_TABLE, empty, ["dt"])
    warehouse.drop_partitions(BASE_TABLE, "dt", window.days())
    remaining = warehouse.read(BASE_TABLE)
    fresh = warehouse.stage(base_rows(new_base_rows(staged, remaining)),
                            "first_login_base_new")
    warehouse.append(fresh, BASE_TABLE, ["dt"])
    return warehouse.read(BASE_TABLE)


def login_base(logins: DataFrame, window: DayWindow = HISTORY_WINDOW) -> DataFrame:
    """The base table after one run on an empty target, as a transform,
    with the packed instant kept alongside ``datetimes``."""
    cand = first_login_candidates(logins, window)
    return cand.select(*LOGIN_KEY, instant_text("instant").alias("datetimes"),
                       F.substring(instant_text("instant"), 1, 8).alias("dt"),
                       "instant")


def _with_instant(base: DataFrame) -> DataFrame:
    if "instant" in base.columns:
        return base
    return base.withColumn("instant", F.col("datetimes").cast("long"))


# ---------------------------------------------------------------------------
# full rebuilds
# ---------------------------------------------------------------------------
BUNDLE_ATTRS = ["fromappcode", "channel", "group", "app"]


def _bundle_rows(base: DataFrame) -> DataFrame:
    return _with_instant(base).where((F.col("app") == BUNDLE_APP)
                                     | (F.col("pkgtype") == COLLECTION_PACKAGE))


def first_login_bundle_device(base: DataFrame) -> DataFrame:
    """Per device, the first login to the bundle app or collection package.
    The NULL device keeps its time but not its attributes."""
    firsts = first_by(_bundle_rows(base), ["hardid"], ["instant"], BUNDLE_ATTRS,
                      where=F.col("instant").isNotNull())
    known = F.col("hardid").isNotNull()
    return firsts.select(
        "hardid", instant_date("first.o0").alias("date"),
        instant_time("first.o0").alias("time"),
        *[F.when(known, F.col(f"first.{a}")).alias(a) for a in BUNDLE_ATTRS])


def device_attribute_history(base: DataFrame) -> DataFrame:
    """Every combination of source code, channel, group and app under which a
    device came to the bundle app or collection package, numbered by first
    appearance."""
    ranked = rank_grouped(_bundle_rows(base), ["hardid"], BUNDLE_ATTRS, "datetimes", "seq")
    return ranked.select("hardid", "seq", *BUNDLE_ATTRS, F.col("datetimes").alias("first_seen"))


def first_login_bundle_user(base: DataFrame) -> DataFrame:
    """Per account, the first login to the bundle app or collection package."""
    firsts = first_by(_bundle_rows(base), ["uid"], ["instant"], BUNDLE_ATTRS,
                      where=F.col("instant").isNotNull())
    return (firsts.where(F.col("first").isNotNull())
            .select("uid", instant_date("first.o0").alias("date"),
                    instant_time("first.o0").alias("time"),
                    *[F.col(f"first.{a}").alias(a) for a in BUNDLE_ATTRS]))


def _game_class(games: DataFrame, run_type: str, column: str) -> DataFrame:
    """Distinct ids of one run type."""
    return (games.where(F.col("run_type") == F.lit(run_type))
            .select(F.col(column).alias("__class_id")).where("__class_id IS NOT NULL")
            .distinct())


def _flag_class(df: DataFrame, games: DataFrame, run_type: str, game_column: str,
                fact_column: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the fact's id belongs to the run type."""
    ids = _game_class(games, run_type, game_column).withColumn(flag, F.lit(True))
    out = df.join(ids, df[fact_column] == ids["__class_id"], "left").drop("__class_id")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


PLATFORM_ATTRS = ["group", "area_province", "area_city", "area_district"]


def first_login_platform_user(base: DataFrame, games: DataFrame) -> DataFrame:
    """Per account, the first login to a partner-platform game from a
    non-own group, with that login's group and area."""
    rows = _with_instant(base).where((F.col("group") > 0)
                                     & ~F.col("group").isin(*OWN_GROUPS))
    ids = _game_class(games, PARTNER_PLATFORM, "game_id")
    rows = rows.join(ids, rows["game"] == ids["__class_id"], "left_semi")
    firsts = first_by(rows, ["uid"], ["instant"], PLATFORM_ATTRS,
                      where=F.col("instant").isNotNull())
    return (firsts.where(F.col("first").isNotNull())
            .select("uid", instant_date("first.o0").alias("date"),
                    *[F.col(f"first.{a}").alias(a) for a in PLATFORM_ATTRS]))


# ---------------------------------------------------------------------------
# incremental candidates (pure transforms over one window of the base)
# ---------------------------------------------------------------------------
PARTNER_ATTRS = ["channel", "group", "ostype", "jointdatafrom"]


def _window_rows(base: DataFrame, window: DayWindow) -> DataFrame:
    return _with_instant(base).where(window.has_text("dt") & F.col("uid").isNotNull())


def partner_user_candidates(base: DataFrame, games: DataFrame,
                            window: DayWindow) -> DataFrame:
    """Per account with a login on a mobile co-publishing app in the window:
    the first such login's time, with the attributes of the account's first
    window login of any kind -- NULL when that login is a different one."""
    rows = _flag_class(_window_rows(base, window), games, MOBILE_COPUBLISHING,
                       "app_id", "app", "qualifies")
    valid = F.col("instant").isNotNull()
    attrs = F.struct(F.col("instant").alias("o0"), *[F.col(a) for a in PARTNER_ATTRS])
    agg = (rows.groupBy("uid")
           .agg(F.max("qualifies").alias("qualifies"),
                F.min(F.when(F.col("qualifies"), F.col("instant"))).alias("m"),
                F.min(F.when(valid, attrs)).alias("first")))
    same = F.col("first.o0") == F.col("m")
    return (agg.where("qualifies")
            .select("uid", instant_date("m").alias("date"), instant_time("m").alias("time"),
                    *[F.when(same, F.col(f"first.{a}")).alias(a) for a in PARTNER_ATTRS],
                    instant_date("m").cast("string").alias("dt")))


def partner_user_app_candidates(base: DataFrame, games: DataFrame,
                                window: DayWindow) -> DataFrame:
    """Per (account, co-publishing app): the first login and its attributes."""
    rows = _window_rows(base, window)
    ids = _game_class(games, MOBILE_COPUBLISHING, "app_id")
    rows = rows.join(ids, rows["app"] == ids["__class_id"], "left_semi")
    firsts = first_by(rows, ["uid", "app"], ["instant"], PARTNER_ATTRS,
                      where=F.col("instant").isNotNull())
    m = F.col("first.o0")
    return firsts.select("uid", instant_date(m).alias("date"), instant_time(m).alias("time"),
                         F.col("first.channel").alias("channel"),
                         F.col("first.group").alias("group"), "app",
                         F.col("first.ostype").alias("ostype"),
                         F.col("first.jointdatafrom").alias("jointdatafrom"),
                         instant_date(m).cast("string").alias("dt"))


def platform_user_game_candidates(base: DataFrame, games: DataFrame,
                                  window: DayWindow) -> DataFrame:
    """Per (account, partner-platform game) with a qualifying login in the
    window: its first qualifying day, and the group of the pair's first
    window login of any group -- NULL when that login is a different one."""
    rows = _window_rows(base, window).where(F.col("game").isNotNull())
    ids = _game_class(games, PARTNER_PLATFORM, "game_id")
    rows = rows.join(ids, rows["game"] == ids["__class_id"], "left_semi")
    qualifies = (F.col("group") > 0) & ~F.col("group").isin(*OWN_GROUPS_PER_GAME)
    qualifies = F.coalesce(qualifies, F.lit(False))
    valid = F.col("instant").isNotNull()
    agg = (rows.groupBy("uid", "game")
           .agg(F.max(qualifies).alias("qualifies"),
                F.min(F.when(qualifies, F.col("instant"))).alias("m"),
                F.min(F.when(valid, F.struct(F.col("instant").alias("o0"),
                                             F.col("group")))).alias("first")))
    same = F.col("first.o0") == F.col("m")
    return (agg.where("qualifies")
            .select("uid", instant_date("m").alias("date"),
                    F.when(same, F.col("first.group")).alias("group"), "game",
                    instant_date("m").cast("string").alias("dt")))


ROOM_COLUMNS = ["uid", "app", "date", "time", "group", "province", "city", "district",
                "hardid", "roomno", "roomtype", "dt"]


def room_candidates(activity: DataFrame) -> DataFrame:
    """Per (account, app), NULL account included, the whole first room
    entry among room groups; ties go to the smaller remaining columns."""
    rows = activity.where(F.col("app").isNotNull() & F.col("group").isin(*ROOM_GROUPS))
    rest = ROOM_COLUMNS[2:-1]
    firsts = first_by(rows, ["uid", "app"], [padded_instant("date", "time")], rest)
    return firsts.select("uid", "app", *[F.col(f"first.{c}").alias(c) for c in rest],
                         F.col("first.date").cast("string").alias("dt"))


# ---------------------------------------------------------------------------
# incremental runs
# ---------------------------------------------------------------------------
def run_incremental(candidates: DataFrame, table: str, keys: list[str],
                    window: DayWindow, warehouse: Warehouse,
                    store: DocumentStore | None = None,
                    collection: str | None = None) -> DataFrame:
    """Drop the window's partitions, keep candidates whose key is absent
    from what remains (NULL matching NULL), stage them, append by ``dt``
    and republish the window's documents.  Returns the table."""
    warehouse.create_empty(table, candidates.limit(0), ["dt"])
    warehouse.drop_partitions(table, "dt", window.days())
    remaining = warehouse.read(table)
    fresh = warehouse.stage(null_safe_anti(candidates, remaining, keys),
                            f"{table}__stage")
    warehouse.append(fresh, table, ["dt"])
    result = warehouse.read(table)
    if store is not None:
        store.replace_range(result.where(window.has_text("dt")),
                            collection or table, window)
    return result


def run_full(rows: DataFrame, table: str, warehouse: Warehouse,
             store: DocumentStore | None = None) -> DataFrame:
    """Overwrite the table and its collection with the same rows."""
    result = warehouse.overwrite(rows, table)
    if store is not None:
        store.overwrite(result, table)
    return result


# ---------------------------------------------------------------------------
# runnable jobs over a folder of raw tables
# ---------------------------------------------------------------------------
def first_login_base_job(spark: SparkSession, base_dir: str,
                         windows: tuple[DayWindow, ...] = (FIRST_RUN, SECOND_RUN),
                         nightly: DayWindow | None = None) -> DataFrame:
    """Base table after running each window in turn on an empty target; ``nightly`` is
    run night by night instead."""
    t = Tables(spark, base_dir)
    warehouse = Warehouse(spark)
    result = candidates = None
    if nightly:
        windows, candidates = nightly.nights(), nightly_candidates(t.login_detail, nightly)
    for w in windows:
        result = run_first_login_base(t.login_detail, w, warehouse, candidates)
    return result


def first_login_base_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base table built night by night over April, as the scheduled job does."""
    return first_login_base_job(spark, base_dir, nightly=DayWindow("20240401", "20240501"))


def _history(spark: SparkSession, base_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, login_base(t.login_detail, HISTORY_WINDOW)


def first_login_bundle_device_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, base = _history(spark, base_dir)
    return run_full(first_login_bundle_device(base), "first_login_bundle_device",
                    Warehouse(spark), DocumentStore(spark))


def device_attribute_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, base = _history(spark, base_dir)
    return device_attribute_history(base)


def first_login_bundle_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, base = _history(spark, base_dir)
    return run_full(first_login_bundle_user(base), "first_login_bundle_user",
                    Warehouse(spark), DocumentStore(spark))


def first_login_platform_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t, base = _history(spark, base_dir)
    return run_full(first_login_platform_user(base, t.game_catalog),
                    "first_login_platform_user", Warehouse(spark), DocumentStore(spark))


def _incremental_job(spark: SparkSession, base_dir: str, build, table: str,
                     keys: list[str], windows: tuple[DayWindow, ...]) -> DataFrame:
    t, base = _history(spark, base_dir)
    warehouse, store = Warehouse(spark), DocumentStore(spark)
    base = warehouse.stage(base, "login_history")
    result = None
    for w in windows:
        result = run_incremental(build(t, base, w), table, keys, w, warehouse, store)
    return result


def first_login_partner_user_job(spark: SparkSession, base_dir: str,
                                 windows: tuple[DayWindow, ...] = (FIRST_RUN, SECOND_RUN)
                                 ) -> DataFrame:
    return _incremental_job(
        spark, base_dir,
        lambda t, b, w: partner_user_candidates(b, t.game_catalog, w),
        "first_login_partner_user", ["uid"], windows)


def first_login_partner_user_app_job(spark: SparkSession, base_dir: str,
                                     windows: tuple[DayWindow, ...] = (FIRST_RUN, SECOND_RUN)
                                     ) -> DataFrame:
    return _incremental_job(
        spark, base_dir,
        lambda t, b, w: partner_user_app_candidates(b, t.game_catalog, w),
        "first_login_partner_user_app", ["uid", "app"], windows)


def first_login_platform_user_game_job(spark: SparkSession, base_dir: str,
                                       windows: tuple[DayWindow, ...] = (FIRST_RUN,
                                                                         SECOND_RUN)
                                       ) -> DataFrame:
    return _incremental_job(
        spark, base_dir,
        lambda t, b, w: platform_user_game_candidates(b, t.game_catalog, w),
        "first_login_platform_user_game", ["uid", "game"], windows)


def first_room_activity_job(spark: SparkSession, base_dir: str,
                            windows: tuple[DayWindow, ...] = (FIRST_RUN, SECOND_RUN)
                            ) -> DataFrame:
    """Every run scans all room history; the window only decides which
    partitions are cleared first."""
    t = Tables(spark, base_dir)
    warehouse, store = Warehouse(spark), DocumentStore(spark)
    candidates = warehouse.stage(room_candidates(t.room_activity), "room_candidates")
    result = None
    for w in windows:
        result = run_incremental(candidates, "first_room_activity", ["uid", "app"], w,
                                 warehouse, store)
    return result


# ---------------------------------------------------------------------------
# The tables stated in DuckDB SQL over the raw tables, used by the tests as
# an independent statement of the results.  Incremental tables are stated
# as their end state after the first run and then the second.
# ---------------------------------------------------------------------------
def _q(c: str) -> str:
    return f'"{c}"'


_KEY_SQL = ", ".join(_q(c) for c in LOGIN_KEY)


def _in_window_sql(col: str, w: DayWindow) -> str:
    return f"({col} >= '{w.start}' AND {col} < '{w.end}')"


def _candidates_sql(w: DayWindow) -> str:
    return f"""
  SELECT {_KEY_SQL},
         min(CASE WHEN length(CAST("time" AS VARCHAR)) <= 6
                  THEN CAST("date" AS VARCHAR) || lpad(CAST("time" AS VARCHAR), 6, '0') END) AS datetimes
  FROM login_detail
  WHERE {_in_window_sql('dt', w)} AND uid IS NOT NULL AND uid <> 0
  GROUP BY {_KEY_SQL}"""


def _base_sql(w: DayWindow) -> str:
    return f"SELECT *, substr(datetimes, 1, 8) AS dt FROM ({_candidates_sql(w)}) c"


def _matching(c: str) -> str:
    return f"coalesce({_q(c)}, '')" if c in LOGIN_TEXT_KEY else _q(c)


FIRST_LOGIN_BASE_SQL = f"""
WITH a AS ({_base_sql(FIRST_RUN)}),
rem AS (SELECT * FROM a WHERE NOT coalesce({_in_window_sql('dt', SECOND_RUN)}, false)),
seen AS (
  SELECT {", ".join(f"{_matching(c)} AS {_q(c)}" for c in LOGIN_KEY)},
         min(datetimes) AS m, true AS present
  FROM rem GROUP BY ALL
),
b AS ({_candidates_sql(SECOND_RUN)}),
new AS (
  SELECT b.* FROM b LEFT JOIN seen ON
    {" AND ".join(f"{('coalesce(b.' + _q(c) + ", '')") if c in LOGIN_TEXT_KEY else 'b.' + _q(c)}"
                  f" IS NOT DISTINCT FROM seen.{_q(c)}" for c in LOGIN_KEY)}
  WHERE seen.present IS NULL OR seen.m > b.datetimes
)
SELECT * FROM rem
UNION ALL
SELECT *, substr(datetimes, 1, 8) AS dt FROM new
"""

_HISTORY_SQL = _base_sql(HISTORY_WINDOW)


def _first_sql(rows: str, keys: list[str], attrs: list[str], require: bool) -> str:
    """Per key: least datetimes, and attributes of a row at that instant
    (ties by the attributes, ascending, NULLs first)."""
    k = ", ".join(_q(c) for c in keys)
    on = " AND ".join(f"r.{_q(c)} IS NOT DISTINCT FROM m.{_q(c)}" for c in keys)
    on2 = " AND ".join(f"m.{_q(c)} IS NOT DISTINCT FROM p.{_q(c)}" for c in keys)
    order = ", ".join(f"r.{_q(a)} ASC NULLS FIRST" for a in attrs)
    where = "WHERE m.m IS NOT NULL" if require else ""
    return f"""
WITH r AS ({rows}),
m AS (SELECT {k}, min(datetimes) AS m FROM r GROUP BY {k}),
p AS (
  SELECT {", ".join(f"r.{_q(c)}" for c in keys)}, {", ".join(f"r.{_q(a)}" for a in attrs)}
  FROM r JOIN m ON {on} AND r.datetimes = m.m
  QUALIFY row_number() OVER (PARTITION BY {", ".join(f"r.{_q(c)}" for c in keys)}
                             ORDER BY {order}) = 1
)
SELECT m.*, {", ".join(f"p.{_q(a)}" for a in attrs)}
FROM m LEFT JOIN p ON {on2} {where}"""


def _date_time(m: str = "m") -> str:
    return (f"CAST(substr({m}, 1, 8) AS INTEGER) AS \"date\", "
            f"CAST(substr({m}, 9) AS INTEGER) AS \"time\"")


FIRST_LOGIN_BUNDLE_DEVICE_SQL = f"""
SELECT hardid, {_date_time()},
       CASE WHEN hardid IS NOT NULL THEN fromappcode END AS fromappcode,
       CASE WHEN hardid IS NOT NULL THEN channel END AS channel,
       CASE WHEN hardid IS NOT NULL THEN "group" END AS "group",
       CASE WHEN hardid IS NOT NULL THEN app END AS app
FROM ({_first_sql(f"SELECT * FROM ({_HISTORY_SQL}) b WHERE app = 3003 OR pkgtype = 1000",
                  ["hardid"], BUNDLE_ATTRS, False)}) x
"""

DEVICE_ATTRIBUTE_HISTORY_SQL = f"""
WITH c AS (SELECT hardid, fromappcode, channel, "group", app, min(datetimes) AS first_seen
           FROM ({_HISTORY_SQL}) b WHERE app = 3003 OR pkgtype = 1000 GROUP BY ALL)
SELECT hardid, row_number() OVER (
         PARTITION BY hardid ORDER BY first_seen NULLS LAST, fromappcode NULLS FIRST,
         channel NULLS FIRST, "group" NULLS FIRST, app NULLS FIRST) AS seq,
       fromappcode, channel, "group", app, first_seen
FROM c
"""

FIRST_LOGIN_BUNDLE_USER_SQL = f"""
SELECT uid, {_date_time()}, fromappcode, channel, "group", app
FROM ({_first_sql(f"SELECT * FROM ({_HISTORY_SQL}) b WHERE app = 3003 OR pkgtype = 1000",
                  ["uid"], BUNDLE_ATTRS, True)}) x
"""

_PARTNER_GAMES = "SELECT game_id FROM game_catalog WHERE run_type = 'jointop_partner'"
_MOBILE_APPS = "SELECT app_id FROM game_catalog WHERE run_type = 'jointop_mobile'"

FIRST_LOGIN_PLATFORM_USER_SQL = f"""
SELECT uid, CAST(substr(m, 1, 8) AS INTEGER) AS "date", "group", area_province, area_city,
       area_district
FROM ({_first_sql(f'''SELECT * FROM ({_HISTORY_SQL}) b WHERE "group" > 0
                      AND "group" NOT IN {OWN_GROUPS} AND game IN ({_PARTNER_GAMES})''',
                  ["uid"], PLATFORM_ATTRS, True)}) x
"""


def _window_rows_sql(w: DayWindow) -> str:
    return (f"SELECT * FROM ({_HISTORY_SQL}) b "
            f"WHERE {_in_window_sql('dt', w)} AND uid IS NOT NULL")


def _partner_user_sql(w: DayWindow) -> str:
    attrs = ", ".join(_q(a) for a in PARTNER_ATTRS)
    order = ", ".join(f"{_q(a)} ASC NULLS FIRST" for a in PARTNER_ATTRS)
    return f"""
SELECT q.uid, {_date_time('q.m')},
       {", ".join(f"CASE WHEN f.datetimes = q.m THEN f.{_q(a)} END AS {_q(a)}"
                  for a in PARTNER_ATTRS)},
       substr(q.m, 1, 8) AS dt
FROM (SELECT uid, min(datetimes) AS m FROM ({_window_rows_sql(w)}) r
      WHERE app IN ({_MOBILE_APPS}) GROUP BY uid) q
LEFT JOIN (SELECT uid, datetimes, {attrs} FROM ({_window_rows_sql(w)}) r
           WHERE datetimes IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY uid ORDER BY datetimes, {order}) = 1) f
  ON q.uid = f.uid"""


def _partner_user_app_sql(w: DayWindow) -> str:
    inner = _first_sql(f"SELECT * FROM ({_window_rows_sql(w)}) r WHERE app IN ({_MOBILE_APPS})",
                       ["uid", "app"], PARTNER_ATTRS, False)
    return f"""
SELECT uid, {_date_time()}, channel, "group", app, ostype, jointdatafrom,
       substr(m, 1, 8) AS dt
FROM ({inner}) x"""


def _platform_user_game_sql(w: DayWindow) -> str:
    rows = (f"SELECT * FROM ({_window_rows_sql(w)}) r "
            f"WHERE game IS NOT NULL AND game IN ({_PARTNER_GAMES})")
    return f"""
SELECT q.uid, CAST(substr(q.m, 1, 8) AS INTEGER) AS "date",
       CASE WHEN f.datetimes = q.m THEN f."group" END AS "group", q.game,
       substr(q.m, 1, 8) AS dt
FROM (SELECT uid, game, min(datetimes) AS m FROM ({rows}) r
      GROUP BY uid, game
      HAVING bool_or(coalesce("group" > 0 AND "group" NOT IN {OWN_GROUPS_PER_GAME}, false))
     ) q0
JOIN (SELECT uid, game, min(datetimes) AS m FROM ({rows}) r
      WHERE "group" > 0 AND "group" NOT IN {OWN_GROUPS_PER_GAME} GROUP BY uid, game) q
  ON q0.uid = q.uid AND q0.game = q.game
LEFT JOIN (SELECT uid, game, datetimes, "group" FROM ({rows}) r
           WHERE datetimes IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY uid, game
                                      ORDER BY datetimes, "group" ASC NULLS FIRST) = 1) f
  ON q.uid = f.uid AND q.game = f.game"""


def _two_runs_sql(build, keys: list[str]) -> str:
    on = " AND ".join(f"b.{_q(k)} IS NOT DISTINCT FROM rem.{_q(k)}" for k in keys)
    return f"""
WITH a AS ({build(FIRST_RUN)}),
rem AS (SELECT * FROM a WHERE NOT coalesce({_in_window_sql('dt', SECOND_RUN)}, false)),
b AS ({build(SECOND_RUN)})
SELECT * FROM rem
UNION ALL
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM rem WHERE {on})
"""


FIRST_LOGIN_PARTNER_USER_SQL = _two_runs_sql(_partner_user_sql, ["uid"])
FIRST_LOGIN_PARTNER_USER_APP_SQL = _two_runs_sql(_partner_user_app_sql, ["uid", "app"])
FIRST_LOGIN_PLATFORM_USER_GAME_SQL = _two_runs_sql(_platform_user_game_sql, ["uid", "game"])

FIRST_ROOM_ACTIVITY_SQL = f"""
SELECT uid, app, "date", "time", "group", province, city, district, hardid, roomno, roomtype,
       CAST("date" AS VARCHAR) AS dt
FROM room_activity
WHERE app IS NOT NULL AND "group" IN {ROOM_GROUPS}
QUALIFY row_number() OVER (
  PARTITION BY uid, app
  ORDER BY TRY_CAST(CAST("date" AS VARCHAR) ||
             CASE WHEN length(CAST("time" AS VARCHAR)) < 6 THEN lpad(CAST("time" AS VARCHAR), 6, '0')
                  ELSE CAST("time" AS VARCHAR) END AS BIGINT) ASC NULLS FIRST,
           "date" NULLS FIRST, "time" NULLS FIRST, "group" NULLS FIRST, province NULLS FIRST,
           city NULLS FIRST, district NULLS FIRST, hardid NULLS FIRST, roomno NULLS FIRST,
           roomtype NULLS FIRST) = 1
"""
