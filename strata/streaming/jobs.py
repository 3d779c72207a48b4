"""Streaming jobs: telemetry and envelope ingestion to columnar files,
decoded person records through SQL and to CSV, and word counts.

Every job takes a streaming DataFrame of bus records and a checkpoint
folder.  The checkpoint records progress (and, for the running counts, the
state store), so a restart after a stop resumes without losing or
repeating rows.  ``run_until_caught_up`` drains what is available and
stops, which is how batch schedulers and tests drive a stream; a service
passes its own trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.functions.text import split_on_space
from strata.plans import logs
from strata.session import fresh_folder
from strata.sources.tables import Tables
from strata.streaming.sources import landed_stream, topic_of

PEOPLE_VIEW = "people"
PEOPLE_QUERY = "SELECT key, name, age FROM people"
PEOPLE_DAY = "20240401"


#: State on local disk with changes logged to the checkpoint, instead of in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stateful(spark: SparkSession, writer: DataStreamWriter,
                 trigger: dict | None = None) -> StreamingQuery:
    """:func:`run_until_caught_up` with ``STATE_ON_DISK``.

    An executor then holds only a cache of the state, so counts of ever more words fit,
    and a micro-batch saves what it changed rather than the whole state.  A query takes
    these settings when it starts; other queries of the session keep theirs.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return run_until_caught_up(writer, trigger)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_until_caught_up(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with ``trigger`` (default: everything available,
    then stop) and wait for it."""
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return q


def telemetry_ingest(stream: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Decode and flatten telemetry messages; append ORC files, unpartitioned."""
    rows = logs.decode_telemetry(topic_of(stream, logs.TELEMETRY_TOPIC))
    w = (rows.writeStream.format("orc").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_until_caught_up(w, trigger)


def envelope_ingest(stream: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    rows = logs.decode_envelope(topic_of(stream, logs.ENVELOPE_TOPIC))
    w = (rows.writeStream.format("orc").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_until_caught_up(w, trigger)


def people_sql(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
               trigger: dict | None = None) -> StreamingQuery:
    """Decode person records, expose them as a session view and append the
    SQL query's result continuously (``console`` in a terminal session)."""
    spark = stream.sparkSession
    logs.decode_people(topic_of(stream, logs.PEOPLE_TOPIC)).createOrReplaceTempView(PEOPLE_VIEW)
    result = spark.sql(PEOPLE_QUERY)
    w = result.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    if fmt != "console":
        w = w.option("path", path)
    return run_until_caught_up(w.outputMode("append"), trigger)


PEOPLE_CSV_SCHEMA = "name string, age int, dt string"
#: Written for a missing name.  Names that start with a backslash get another
#: one in front, so none can be taken for the marker.
CSV_NULL = "\\N"
#: Quotes are doubled, so a backslash is an ordinary character, and outer white
#: space is kept.
CSV_FORMAT = {"nullValue": CSV_NULL, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def people_to_csv(stream: DataFrame, path: str, checkpoint: str, day: str = PEOPLE_DAY,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land decoded person records as CSV under the fixed ``dt=<day>`` folder."""
    rows = (logs.decode_people(topic_of(stream, logs.PEOPLE_TOPIC))
            .select(F.when(F.col("name").startswith("\\"), F.concat(F.lit("\\"), "name"))
                    .otherwise(F.col("name")).alias("name"), "age", F.lit(day).alias("dt")))
    w = (rows.writeStream.format("csv").partitionBy("dt").option("path", path)
         .options(**CSV_FORMAT).option("checkpointLocation", checkpoint).outputMode("append"))
    return run_until_caught_up(w, trigger)


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """Person records landed by :func:`people_to_csv`, ``dt`` from the folder."""
    rows = (spark.read.schema(PEOPLE_CSV_SCHEMA).option("basePath", path)
            .options(multiLine=True, **CSV_FORMAT).csv(path))
    return rows.withColumn("name", F.when(F.col("name").startswith("\\"),
                                          F.substr("name", F.lit(2))).otherwise(F.col("name")))


def chat_words(stream: DataFrame) -> DataFrame:
    lines = topic_of(stream, logs.CHAT_TOPIC).select(F.col("value").cast("string").alias("line"))
    return lines.select(F.explode(split_on_space(F.col("line"))).alias("word"))


def running_counts(stream: DataFrame) -> DataFrame:
    """Cumulative word counts.  The state holds one row per distinct word
    and is never evicted (no watermark: counts are all-time by meaning)."""
    return chat_words(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(stream: DataFrame, path: str | None, checkpoint: str,
                       trigger: dict | None = None, sink: str = "folder") -> StreamingQuery:
    """Emit the complete count table on every trigger: to the console for a
    terminal session (``sink="console"``), or under ``<path>/batch_id=<n>``
    so each emission can be read back."""
    if sink == "console":
        w = (running_counts(stream).writeStream.outputMode("complete").format("console")
             .option("checkpointLocation", checkpoint).option("truncate", False))
        return run_stateful(stream.sparkSession, w, trigger)
    return _emit_complete(running_counts(stream), path, checkpoint, trigger)


def _emit_complete(counts: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Write the complete result under ``<path>/batch_id=<n>`` at every
    trigger; a repeated batch replaces its own folder."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(emit))
    return run_stateful(counts.sparkSession, w, trigger)


def crash_rate_watch(stream: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep crash rates per client hour and operating system.  Every trigger
    writes them all, so late messages correct hours already reported.  The
    state is one row for each hour and system and is never evicted, because
    no message may be dropped for lateness."""
    return _emit_complete(logs.crash_rates(stream), path, checkpoint, trigger)


def latest_emitted(spark: SparkSession, path: str) -> DataFrame:
    """The complete table that a running count wrote at its last trigger."""
    emitted = spark.read.parquet(path)
    last = emitted.agg(F.max("batch_id").alias("b"))
    return emitted.join(last, emitted["batch_id"] == last["b"], "left_semi").drop("batch_id")


def running_word_count_table(stream: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the running counts in one Parquet table, replaced after each
    micro-batch."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    w = (running_counts(stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(replace))
    return run_stateful(stream.sparkSession, w, trigger)


def micro_batch_word_count(stream: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Counts within each micro-batch only (no state), under
    ``<path>/batch_id=<n>``; a batch repeated after a failure replaces its own
    folder.  A one-second processing-time trigger in service."""
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(split_on_space(F.col("line"))).alias("word"))
        (words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    lines = topic_of(stream, logs.CHAT_TOPIC).select(F.col("value").cast("string").alias("line"))
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch)
    return run_until_caught_up(w, trigger)


# ---------------------------------------------------------------------------
# runnable jobs: replay the landed bus table as a stream
# ---------------------------------------------------------------------------
def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_stream(spark, Tables(spark, base_dir).path("log_messages"))


def client_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "client-log")
    telemetry_ingest(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.orc(f"{root}/out")


def client_log_envelope_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "client-envelope")
    envelope_ingest(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.orc(f"{root}/out")


def people_stream_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "people-sql")
    people_sql(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def people_stream_to_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "people-csv")
    people_to_csv(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return read_people_csv(spark, f"{root}/out")


def running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "running-words")
    running_word_count(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return latest_emitted(spark, f"{root}/out")


def running_word_count_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "word-table")
    running_word_count_table(_stream(spark, base_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def micro_batch_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "batch-words")
    stream = landed_stream(spark, Tables(spark, base_dir).path("log_messages"),
                           max_files_per_trigger=1)
    micro_batch_word_count(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(F.col("batch_id").cast("long"), "word",
                                                    "count")


def client_crash_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_folder(spark, "crash-rate")
    crash_rate_watch(_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return latest_emitted(spark, f"{root}/out")
