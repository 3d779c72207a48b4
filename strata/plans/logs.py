"""Batch jobs over landed message-bus records and document texts: client
telemetry decoding and checks, chat-line text utilities, word counts and
pattern extraction, summary statistics and a sorted preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import text as tx
from strata.functions.dates import wall_clock
from strata.functions.jsonfields import json_path, typed_field, with_object
from strata.session import fresh_folder
from strata.sources.tables import Tables

#: Telemetry fields in message order: 14 integers (uid 64-bit), 20 strings.
TELEMETRY_INT_FIELDS = ["uid", "date", "time", "cpu-cores", "cpu-frequency", "cpu-percent",
                        "duration", "eqpt-h", "eqpt-w", "group-channel", "group-id",
                        "number", "mem-percent", "mem-total"]
TELEMETRY_TEXT_FIELDS = ["area-province", "area-city", "area-district", "area-ip",
                         "browser-type", "browser-vers", "cpu-type", "event", "group-code",
                         "group-vers", "hallarea-province", "hallarea-city",
                         "hallarea-district", "hard-disk", "hard-mac", "hard-machine",
                         "session", "os-arch", "os-factory", "os-type"]

TELEMETRY_TOPIC = "pc_client_log"
ENVELOPE_TOPIC = "client_log_es"
PEOPLE_TOPIC = "people"
CHAT_TOPIC = "chat_lines"


def column_name(field: str) -> str:
    return field.replace("-", "_")


def topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(name))


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages with their parsed JSON object as ``__v``."""
    return with_object(messages, F.col("value").cast("string"))


def decode_telemetry(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per telemetry message with its 36 flat columns.  A payload
    that is not a complete JSON object gives all 36 NULL."""
    cols = []
    for f in TELEMETRY_INT_FIELDS:
        kind = "bigint" if f == "uid" else "int"
        cols.append(typed_field(F.col("__v"), json_path(f), kind).alias(column_name(f)))
    for f in TELEMETRY_TEXT_FIELDS:
        cols.append(typed_field(F.col("__v"), json_path(f), "string").alias(column_name(f)))
    cols.append(typed_field(F.col("__v"), json_path("geo", "lat"), "string").alias("lat"))
    cols.append(typed_field(F.col("__v"), json_path("geo", "lon"), "string").alias("lon"))
    return with_payload(messages).select(*keep, *cols)


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Client version and coordinates from a search-index envelope."""
    src = ("_source",)
    return with_payload(messages).select(
        typed_field(F.col("__v"), json_path(*src, "father-vers"), "string").alias("father_vers"),
        typed_field(F.col("__v"), json_path(*src, "geo", "lat"), "string").alias("lat"),
        typed_field(F.col("__v"), json_path(*src, "geo", "lon"), "string").alias("lon"))


def decode_people(messages: DataFrame) -> DataFrame:
    """``key`` as text, ``name`` text and ``age`` 32-bit integer."""
    return with_payload(messages).select(
        F.col("key").cast("string").alias("key"), typed_field(F.col("__v"), json_path("name"), "string").alias("name"),
        typed_field(F.col("__v"), json_path("age"), "int").alias("age"))


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Seconds from the client event (payload date and time, wall clock) to
    the message's bus timestamp, for messages with a valid event instant."""
    d = decode_telemetry(topic(messages, TELEMETRY_TOPIC), keep=("offset", "timestamp"))
    out = d.select("offset", "timestamp",
                   wall_clock(F.col("date"), F.col("time")).alias("event_ts"))
    lag = F.timestamp_diff("SECOND", F.col("event_ts"),
                           F.col("timestamp").cast("timestamp_ntz"))
    return out.where(F.col("event_ts").isNotNull()).select(
        "offset", "event_ts", lag.cast("long").alias("lag_seconds"))


def crash_rates(messages: DataFrame) -> DataFrame:
    """Per client hour and operating system, telemetry messages and how many
    of them report a crash; messages without a valid event instant are left
    out, redelivered ones count again.  Works on a table and on a stream."""
    date, time = F.col("date"), F.col("time")
    whole_hour = time - time % 10000
    events = (decode_telemetry(topic(messages, TELEMETRY_TOPIC))
              .where(wall_clock(date, time).isNotNull())
              .select(wall_clock(date, whole_hour).alias("hour"), "os_factory",
                      F.coalesce(F.col("event") == "crash", F.lit(False)).alias("crashed")))
    counted = events.groupBy("hour", "os_factory").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("crashed").alias("crashes"))
    return counted.withColumn("crash_rate", F.col("crashes") / F.col("messages"))


def percent_ok(field: str) -> F.Column:
    value = typed_field(F.col("__v"), json_path(field), "bigint")
    return F.coalesce(value.between(0, 100), F.lit(False))


def validate_telemetry(messages: DataFrame) -> DataFrame:
    """Per telemetry message: parsed, percent-field checks and overall
    validity, with the raw value kept for quarantining."""
    checked = with_payload(topic(messages, TELEMETRY_TOPIC))
    parsed = F.col("__v").isNotNull()
    cpu = parsed & percent_ok("cpu-percent")
    mem = parsed & percent_ok("mem-percent")
    return checked.select("offset", "value", parsed.alias("parsed"),
                          cpu.alias("cpu_percent_ok"), mem.alias("mem_percent_ok"),
                          (parsed & cpu & mem).alias("valid"))


def quarantine_invalid(checked: DataFrame, path: str) -> None:
    """Write failing messages with their raw value to a quarantine folder."""
    (checked.where(~F.col("valid"))
     .select("offset", F.col("value").cast("string").alias("value"))
     .write.mode("append").parquet(path))


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every token from splitting on single spaces."""
    words = texts.where(F.col(column).isNotNull()).select(
        F.explode(tx.split_on_space(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def extract_phone_numbers(docs: DataFrame) -> DataFrame:
    """One row per non-overlapping phone-like match, in text order."""
    matches = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(tx.PHONE_PATTERN), 0)))
    return matches.select("doc_id", F.col("pos").cast("int").alias("match_no"),
                          F.col("col").alias("phone"))


def normalize_chat_lines(messages: DataFrame) -> DataFrame:
    return topic(messages, CHAT_TOPIC).select(
        "offset", tx.normalize_spaces(F.col("value").cast("string")).alias("clean"))


SEARCH_NEEDLE = "win"


def search_chat_lines(messages: DataFrame, needle: str = SEARCH_NEEDLE) -> DataFrame:
    s = F.col("value").cast("string")
    return topic(messages, CHAT_TOPIC).select(
        "offset", tx.first_position(s, needle).cast("int").alias("first_pos"),
        tx.occurrences(s, needle).cast("int").alias("occurrences"),
        s.startswith(needle).alias("starts_with"), s.endswith(needle).alias("ends_with"))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the
    non-NULL values, as ``(statistic, value)`` rows from one aggregation."""
    c = F.col(column)
    agg = df.agg(F.count(c).cast("double").alias("count"), F.avg(c).alias("mean"),
                 F.stddev_samp(c).alias("stddev"), F.min(c).cast("double").alias("min"),
                 F.max(c).cast("double").alias("max"))
    stats = ["count", "mean", "stddev", "min", "max"]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
        for s in stats])))


LOGIN_ORDER_LEAD = ["date", "time", "uid"]


def preview_sorted(logins: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by date, time, uid and then every other column,
    ascending with NULLs first; a top-k, not a full sort."""
    order = LOGIN_ORDER_LEAD + [c for c in logins.columns if c not in LOGIN_ORDER_LEAD]
    sort = [F.col(c).asc_nulls_first() for c in order]
    top = logins.orderBy(*sort).limit(n)
    rank = F.row_number().over(Window.orderBy(*sort)).cast("int").alias("rank")
    return top.select(rank, *logins.columns)


# ---------------------------------------------------------------------------
# runnable jobs over a folder of raw tables
# ---------------------------------------------------------------------------
def client_log_delivery_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_lag(Tables(spark, base_dir).log_messages)


def validate_client_log_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = validate_telemetry(Tables(spark, base_dir).log_messages)
    quarantine_invalid(checked, fresh_folder(spark, "quarantine"))
    return checked.select("offset", "parsed", "cpu_percent_ok", "mem_percent_ok", "valid")


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(Tables(spark, base_dir).documents)


def extract_phone_numbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_phone_numbers(Tables(spark, base_dir).documents)


def normalize_chat_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_chat_lines(Tables(spark, base_dir).log_messages)


def search_chat_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_chat_lines(Tables(spark, base_dir).log_messages)


def describe_amounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_column(Tables(spark, base_dir).mall_sales, "currencynum")


def preview_sorted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview_sorted(Tables(spark, base_dir).login_detail)


# ---------------------------------------------------------------------------
# The jobs stated in DuckDB SQL over the raw tables, used by the tests.
# ---------------------------------------------------------------------------
def _object_sql(topic_name: str, extra: str = "") -> str:
    """Payload text when it is a complete JSON object, else NULL."""
    return (f"SELECT {extra}CASE WHEN json_valid(decode(value)) AND "
            f"json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS t "
            f"FROM log_messages WHERE topic = '{topic_name}'")


def _jpath(*names: str) -> str:
    return "$" + "".join(f'."{n}"' for n in names)


def _int_sql(path: str, kind: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(t, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(t, '{path}') AS {kind}) END")


def _text_sql(path: str) -> str:
    return f"CASE WHEN json_type(t, '{path}') = 'VARCHAR' THEN json_extract_string(t, '{path}') END"


_TELEMETRY_COLUMNS_SQL = ", ".join(
    [f"{_int_sql(_jpath(f), 'BIGINT' if f == 'uid' else 'INTEGER')} AS {column_name(f)}"
     for f in TELEMETRY_INT_FIELDS]
    + [f"{_text_sql(_jpath(f))} AS {column_name(f)}" for f in TELEMETRY_TEXT_FIELDS]
    + [f"{_text_sql(_jpath('geo', 'lat'))} AS lat", f"{_text_sql(_jpath('geo', 'lon'))} AS lon"])

CLIENT_LOG_INGEST_SQL = (f"SELECT {_TELEMETRY_COLUMNS_SQL} "
                         f"FROM ({_object_sql(TELEMETRY_TOPIC)}) m")

CLIENT_LOG_ENVELOPE_INGEST_SQL = f"""
SELECT {_text_sql(_jpath('_source', 'father-vers'))} AS father_vers,
       {_text_sql(_jpath('_source', 'geo', 'lat'))} AS lat,
       {_text_sql(_jpath('_source', 'geo', 'lon'))} AS lon
FROM ({_object_sql(ENVELOPE_TOPIC)}) m"""

PEOPLE_STREAM_SQL_SQL = f"""
SELECT k AS key, {_text_sql(_jpath('name'))} AS name, {_int_sql(_jpath('age'))} AS age
FROM ({_object_sql(PEOPLE_TOPIC, 'decode(key) AS k, ')}) m"""

PEOPLE_STREAM_TO_CSV_SQL = f"""
SELECT {_text_sql(_jpath('name'))} AS name, {_int_sql(_jpath('age'))} AS age,
       '20240401' AS dt
FROM ({_object_sql(PEOPLE_TOPIC)}) m"""

#: Unicode White_Space, spelled out for an engine whose \\s is ASCII only.
_WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_CHAT_SQL = "SELECT \"offset\", decode(value) AS t FROM log_messages WHERE topic = 'chat_lines'"

RUNNING_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(t, ' ')) AS w FROM ({_CHAT_SQL}) c) x GROUP BY w"""

NORMALIZE_CHAT_LINES_SQL = f"""
SELECT "offset", trim(regexp_replace(lower(t), '{_WHITE_SPACE}+', ' ', 'g'), ' ') AS clean
FROM ({_CHAT_SQL}) c"""

SEARCH_CHAT_LINES_SQL = f"""
SELECT "offset", CAST(instr(t, 'win') - 1 AS INTEGER) AS first_pos,
       CAST((length(t) - length(replace(t, 'win', ''))) // 3 AS INTEGER) AS occurrences,
       starts_with(t, 'win') AS starts_with, suffix(t, 'win') AS ends_with
FROM ({_CHAT_SQL}) c"""

WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents WHERE text IS NOT NULL) x
GROUP BY w"""

EXTRACT_PHONE_NUMBERS_SQL = """
SELECT doc_id, CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS match_no, unnest(m) AS phone
FROM (SELECT doc_id, regexp_extract_all(text, '1[3578][0-9]{9}') AS m
      FROM documents WHERE text IS NOT NULL) x"""

DESCRIBE_AMOUNTS_SQL = """
SELECT 'count' AS statistic, CAST(count(currencynum) AS DOUBLE) AS value FROM mall_sales
UNION ALL SELECT 'mean', avg(currencynum) FROM mall_sales
UNION ALL SELECT 'stddev', stddev_samp(currencynum) FROM mall_sales
UNION ALL SELECT 'min', CAST(min(currencynum) AS DOUBLE) FROM mall_sales
UNION ALL SELECT 'max', CAST(max(currencynum) AS DOUBLE) FROM mall_sales"""

_LOGIN_COLUMNS = ["uid", "group", "app", "fromapp", "game", "channel", "promcode", "hardid",
                  "sys", "gamecode", "datatype", "pkgtype", "fromappcode", "ostype",
                  "jointdatafrom", "area_province", "area_city", "area_district", "date",
                  "time", "dt"]
_PREVIEW_ORDER = LOGIN_ORDER_LEAD + [c for c in _LOGIN_COLUMNS if c not in LOGIN_ORDER_LEAD]

PREVIEW_SORTED_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY
           {", ".join(f'"{c}" ASC NULLS FIRST' for c in _PREVIEW_ORDER)}) AS INTEGER) AS rank,
         {", ".join(f'"{c}"' for c in _LOGIN_COLUMNS)}
  FROM login_detail) x
WHERE rank <= 20"""

_OFFSET_TS = '"offset", "timestamp", '

_TELEMETRY_TIMES_SQL = (f"SELECT \"offset\", \"timestamp\", {_int_sql(_jpath('date'))} AS d, "
                        f"{_int_sql(_jpath('time'))} AS tm "
                        f"FROM ({_object_sql(TELEMETRY_TOPIC, _OFFSET_TS)}) m")

CLIENT_LOG_DELIVERY_LAG_SQL = f"""
WITH p AS ({_TELEMETRY_TIMES_SQL}),
q AS (SELECT *, TRY(make_timestamp(d // 10000, (d // 100) % 100, d % 100,
                                   tm // 10000, (tm // 100) % 100, tm % 100)) AS event_ts
      FROM p WHERE d BETWEEN 10000101 AND 99991231 AND tm BETWEEN 0 AND 235959
        AND tm % 100 < 60 AND (tm // 100) % 100 < 60)
SELECT "offset", event_ts,
       CAST(trunc((epoch_us("timestamp") - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM q WHERE event_ts IS NOT NULL AND strftime(event_ts, '%Y%m%d') = CAST(d AS VARCHAR)"""


def _percent_ok_sql(field: str) -> str:
    v = _int_sql(_jpath(field), "BIGINT")
    return f"coalesce({v} BETWEEN 0 AND 100, false)"


VALIDATE_CLIENT_LOG_FIELDS_SQL = f"""
SELECT "offset", parsed, parsed AND cpu AS cpu_percent_ok, parsed AND mem AS mem_percent_ok,
       parsed AND cpu AND mem AS valid
FROM (SELECT "offset", t IS NOT NULL AS parsed, {_percent_ok_sql('cpu-percent')} AS cpu,
             {_percent_ok_sql('mem-percent')} AS mem
      FROM ({_object_sql(TELEMETRY_TOPIC, '"offset", ')}) m) x"""

CLIENT_CRASH_RATE_SQL = f"""
WITH m AS (SELECT try_strptime(lpad(CAST("date" AS VARCHAR), 8, '0')
                               || lpad(CAST("time" AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS ts,
                  os_factory, event
           FROM ({CLIENT_LOG_INGEST_SQL}) t WHERE "date" >= 10000101 AND "time" BETWEEN 0 AND 235959)
SELECT date_trunc('hour', ts) AS hour, os_factory, count(*) AS messages,
       count(*) FILTER (event = 'crash') AS crashes,
       count(*) FILTER (event = 'crash') / CAST(count(*) AS DOUBLE) AS crash_rate
FROM m WHERE ts IS NOT NULL GROUP BY ALL
"""
