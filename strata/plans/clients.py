"""Reports that set the PC client's telemetry beside the accounts' logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import wall_clock
from strata.operators.relational import greatest_before
from strata.plans.logs import (CLIENT_LOG_INGEST_SQL, TELEMETRY_TOPIC, decode_telemetry, topic)
from strata.session import stored
from strata.sources.tables import Tables


def _telemetry(decoded: DataFrame) -> DataFrame:
    """Decoded telemetry of real accounts with a valid ``instant``."""
    return (decoded.where("uid IS NOT NULL AND uid <> 0")
            .withColumn("instant", wall_clock(F.col("date"), F.col("time")))
            .where("instant IS NOT NULL"))


def latest_login(events: DataFrame, logins: DataFrame) -> DataFrame:
    """``events`` (``uid``, ``instant``) with ``game``, that of the account's latest login
    at or before them; of logins at one instant the smallest game counts.

    Logins and events of an account are put in one order, in which each event takes the
    last login before it, so an account with very many logins may span several tasks.
    """
    mine = logins.join(events.select("uid").distinct(), "uid", "left_semi").select(
        "uid", wall_clock(F.col("date"), F.col("time")).alias("instant"), "game")
    known = mine.where("instant IS NOT NULL").groupBy("uid", "instant").agg(F.min("game").alias("game"))
    place = lambda event: F.struct("instant", F.lit(event).alias("event")).alias("place")
    login = F.struct("instant", "game")
    rows = known.select("uid", place(False), login.alias("login")).unionByName(
        events.select("uid", place(True), F.lit(None).cast(known.select(login).schema[0].dataType)
                      .alias("login")))
    return greatest_before(rows, "uid", "place", "login", "latest").where("place.event").select(
        "uid", F.col("place.instant").alias("instant"), F.col("latest.game").alias("game"))


def crashes_by_game(messages: DataFrame, logins: DataFrame, games: DataFrame) -> DataFrame:
    """Client crashes, and the accounts they hit, by the game last logged in to.

    Redelivered messages count once.  Crashes without a login, or whose login names no
    game, share a row with a NULL game.

    Only messages that mention a crash are decoded, and the decoded rows are stored:
    a filter on fields still to be decoded would parse the message for each mention of one.
    """
    text = F.col("value").cast("string")
    # JSON may also write the letters of the event as escapes, such as \u0063 for c
    mentioned = topic(messages, TELEMETRY_TOPIC).where(text.contains("crash") | text.contains("\\u00"))
    decoded = stored(decode_telemetry(mentioned), "crash-messages")
    crashes = _telemetry(decoded).where("event = 'crash'").distinct().select("uid", "instant")
    counted = latest_login(crashes, logins).groupBy(F.col("game").alias("game_id")).agg(
        F.count(F.lit(1)).alias("crashes"), F.count_distinct("uid").alias("accounts"))
    names = games.groupBy(F.col("game_id").alias("id")).agg(F.min("game_name").alias("game_name"))
    return counted.join(names, F.col("game_id") == F.col("id"), "left").select(
        "game_id", "game_name", "crashes", "accounts")


def peak_online_accounts(messages: DataFrame) -> DataFrame:
    """Each day's highest number of accounts with the client running, and since when.

    A message says that the client ran for ``duration`` seconds up to its instant.  What
    an earlier run of the account already covers is cut off, and the rest is cut at
    midnights.  Starts and ends are then added up by second, so a day has at most
    86,401 rows to go through.
    """
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("duration"))
    runs = (_telemetry(decode_telemetry(topic(messages, TELEMETRY_TOPIC))).where("duration > 0")
            .select("uid", F.struct((F.col("instant") - length).alias("start"), F.col("instant")
                                    .alias("end")).alias("run")).distinct()
            .withColumn("end", F.col("run.end")))
    own = greatest_before(runs, "uid", "run", "end", "covered").select(
        F.greatest("run.start", "covered").alias("start"), "end").where("start < end")
    days = own.withColumn("day", F.explode(F.sequence(
        F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))))
    midnight = lambda c: c.cast("timestamp_ntz")
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).cast("long").alias("change"))
    changes = days.select("day", F.inline(F.array(
        change(F.greatest("start", midnight(F.col("day"))), 1),
        change(F.least("end", midnight(F.date_add("day", 1))), -1))))
    summed = changes.groupBy("day", "at").agg(F.sum("change").alias("change"))
    online = summed.withColumn("online", F.expr(
        "sum(change) OVER (PARTITION BY day ORDER BY at ROWS UNBOUNDED PRECEDING)"))
    peak = online.groupBy("day").agg(F.min(F.struct(F.negative("online").alias("n"), "at")).alias("p"))
    return peak.select(F.date_format("day", "yyyyMMdd").cast("int").alias("day"),
                       F.negative("p.n").alias("peak"), F.col("p.at").alias("peak_from"))


def crashes_by_game_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return crashes_by_game(t.log_messages, t.login_detail, t.game_catalog)


def peak_online_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_online_accounts(Tables(spark, base_dir).log_messages)


_INSTANT = ("CASE WHEN date BETWEEN 10000101 AND 99991231 AND time BETWEEN 0 AND 235959 THEN "
            "try_strptime(date || lpad(CAST(time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') END")
_TELEMETRY = f"""SELECT *, {_INSTANT} AS t FROM ({CLIENT_LOG_INGEST_SQL}) m
                 WHERE uid IS NOT NULL AND uid <> 0"""

CRASHES_BY_GAME_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({_TELEMETRY}) r WHERE t IS NOT NULL AND event = 'crash'),
l AS (SELECT uid, {_INSTANT} AS t, min(game) AS game FROM login_detail GROUP BY ALL),
g AS (SELECT c.uid, l.game FROM c ASOF LEFT JOIN (SELECT * FROM l WHERE t IS NOT NULL) l
      ON c.uid = l.uid AND c.t >= l.t)
SELECT game AS game_id, (SELECT min(game_name) FROM game_catalog k WHERE k.game_id = g.game) AS game_name,
       count(*) AS crashes, count(DISTINCT uid) AS accounts FROM g GROUP BY game
"""

PEAK_ONLINE_ACCOUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT uid, t - to_seconds(duration) AS s, t AS e
           FROM ({_TELEMETRY}) x WHERE t IS NOT NULL AND duration > 0),
m AS (SELECT s AS moment FROM r
      UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM r),
n AS (SELECT moment, count(DISTINCT uid) AS online FROM m JOIN r ON s <= moment AND moment < e GROUP BY moment)
SELECT CAST(strftime(moment, '%Y%m%d') AS INTEGER) AS day, max(online) AS peak,
       arg_min(moment, (-online, moment)) AS peak_from FROM n GROUP BY 1
"""
