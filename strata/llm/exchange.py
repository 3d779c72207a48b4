"""Dealing documents to buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing document id, after all others.
NO_ID = (1 << 63) - 1


def bucket_of(doc_id: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document's text is handled."""
    return np.mod(doc_id ^ (doc_id >> 20), buckets)


def in_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, id, text`` of each row; see :func:`bucket_of`."""
    key: Column = F.coalesce("doc_id", F.lit(NO_ID))
    return docs.select(key.alias("id"), F.coalesce("text", F.lit("")).alias("text")).select(
        F.pmod(F.col("id").bitwiseXOR(F.shiftright("id", 20)), F.lit(buckets)).cast("int")
        .alias("bucket"), "id", "text")


def bucket_count(docs: DataFrame, for_each: int) -> int:
    """An odd number of buckets, ``for_each`` for every shuffle partition."""
    return for_each * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
