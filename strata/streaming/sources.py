"""Stream sources of message-bus records (``topic, partition, offset,
timestamp, key, value``).

With the Kafka connector on the classpath, :func:`kafka_stream` subscribes
to topics from the earliest offsets.  Offline, :func:`landed_stream`
replays records landed as files (for instance a Parquet table of the bus)
through the file stream source, which tracks processed files in the
checkpoint exactly as Kafka offsets are tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, as a ``value`` column."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).load())


def _as_glob(path: str) -> str:
    """A glob that matches exactly ``path``; the file source needs a glob
    to accept a single file as well as a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def landed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Bus records landed as files, read as a stream from the beginning."""
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_as_glob(path))


def topic_of(stream: DataFrame, name: str) -> DataFrame:
    return stream.where(F.col("topic") == F.lit(name))
