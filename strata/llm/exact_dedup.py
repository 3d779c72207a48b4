"""Exact deduplication with an index of live text digests.

The index is split into shards by digest.  A shard is a cuckoo filter over
short fingerprints and, beside it, the stored keys: the full digest, the
document that stays and the number of copies.  A digest that the filter
doesn't know is new and needs no look-up; a hit is verified against the stored
keys.  A filter that overflows is built anew, twice as large, from those keys.
Digests can be deleted, so a text that was taken down can come back as new.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import join_summary
from strata.session import fresh_folder
from strata.sources.tables import read_table

SLOTS = 4
MAX_KICKS = 200
#: Parts into which the copies of one text are pre-aggregated.
PARTS = 8
#: Shards for each shuffle partition.
SHARDS_PER_PARTITION = 8

#: Stands for a missing document id, after all others.
NO_ID = (1 << 63) - 1

STATE = "shard int, digest binary, keep_id bigint, copies bigint, filter binary"


def normalised(text: Column) -> Column:
    """Text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class CuckooFilter:
    """Set of 64-bit keys that may err towards "present".

    Each key's 16-bit fingerprint lies in one of two buckets of four slots.
    ``add`` returns the keys for which no room was found, after moving
    fingerprints to their other bucket up to ``MAX_KICKS`` times.
    """

    def __init__(self, buckets: int, table: np.ndarray | None = None):
        self.buckets = buckets
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        return cls(1 << max(2, int(np.ceil(np.log2(max(1, n) / (SLOTS * 0.8))))))

    @classmethod
    def from_bytes(cls, raw: bytes) -> CuckooFilter:
        table = np.frombuffer(raw, np.uint16).reshape(-1, SLOTS).copy()
        return cls(len(table), table)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (keys & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return (bucket ^ (prints.astype(np.int64) * 0x5BD1E995)) & (self.buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, one = self._places(keys)
        two = self._other(one, prints)
        return ((self.table[one] == prints[:, None]).any(1)
                | (self.table[two] == prints[:, None]).any(1))

    def add(self, keys: np.ndarray) -> int:
        """Insert all keys; returns how many found no place."""
        prints, bucket = self._places(keys)
        rng = np.random.default_rng(len(keys))
        for turn in range(MAX_KICKS):
            if turn == 1:
                bucket = self._other(bucket, prints)
            # one key for each bucket at a time; the others wait for the next turn
            while len(prints):
                _, lead = np.unique(bucket, return_index=True)
                free = self.table[bucket[lead]] == 0
                fits = free.any(1)
                chosen = lead[fits]
                if not len(chosen):
                    break
                self.table[bucket[chosen], free[fits].argmax(1)] = prints[chosen]
                rest = np.ones(len(prints), bool)
                rest[chosen] = False
                prints, bucket = prints[rest], bucket[rest]
            if not len(prints):
                return 0
            if turn >= 1:
                _, lead = np.unique(bucket, return_index=True)
                slot = rng.integers(0, SLOTS, len(lead))
                evicted = self.table[bucket[lead], slot]
                self.table[bucket[lead], slot] = prints[lead]
                prints = prints.copy()
                prints[lead] = evicted
                bucket = bucket.copy()
                bucket[lead] = self._other(bucket[lead], evicted)
        return len(prints)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are known to be present."""
        prints, one = self._places(keys)
        two = self._other(one, prints)
        for p, a, b in zip(prints, one, two, strict=True):
            row = a if (self.table[a] == p).any() else b
            slot = np.flatnonzero(self.table[row] == p)
            if len(slot):
                self.table[row, slot[0]] = 0


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), "<u8").astype(np.uint64)


class _Shard:
    """One shard's filter and stored keys, in memory for one group."""

    def __init__(self, stored: pd.DataFrame):
        keys = stored[stored["digest"].notna()]
        self.keys = {bytes(d): [int(k), int(c)] for d, k, c in
                     zip(keys["digest"], keys["keep_id"], keys["copies"], strict=True)}
        saved = stored["filter"].dropna()
        self.filter = CuckooFilter.from_bytes(saved.iloc[0]) if len(saved) else None

    def insert(self, part: pd.DataFrame) -> None:
        """Insert digests that are distinct within ``part``."""
        digests = [bytes(d) for d in part["digest"]]
        if self.filter is None:
            self.filter = CuckooFilter.for_keys(len(digests))
        words = _words(digests)
        hits = self.filter.contains(words)
        new = []
        for i, (d, k, c, hit) in enumerate(zip(digests, part["keep_id"], part["copies"], hits,
                                               strict=True)):
            held = self.keys.get(d) if hit else None
            if held:
                held[0], held[1] = min(held[0], int(k)), held[1] + int(c)
            else:
                self.keys[d] = [int(k), int(c)]
                new.append(i)
        if self.filter.add(words[new]):
            self.resize()

    def delete(self, digests: list[bytes]) -> None:
        gone = [d for d in digests if self.keys.pop(d, None)]
        if gone:
            self.filter.remove(_words(gone))

    def resize(self) -> None:
        """Build a filter of twice the size from the stored keys, or larger."""
        size = self.filter.buckets
        words = _words(list(self.keys))
        left = 1
        while left:
            size *= 2
            self.filter = CuckooFilter(size)
            left = self.filter.add(words)

    def frame(self, shard: int) -> pd.DataFrame:
        n = len(self.keys)
        rows = pd.DataFrame({
            "shard": np.int32(shard), "digest": [*self.keys, None],
            "keep_id": np.array([v[0] for v in self.keys.values()] + [0], np.int64),
            "copies": np.array([v[1] for v in self.keys.values()] + [0], np.int64),
            "filter": [None] * n + [self.filter.to_bytes() if self.filter else None]})
        return rows


class DigestIndex:
    """The live digests of a corpus, kept as Parquet in a shared folder.

    Every change writes a new generation; the one before stays readable.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, shards: int | None = None):
        self.spark = spark
        self.folder = folder or fresh_folder(spark, "digest-index")
        self.shards = shards or SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions"))
        self.generation = 0

    def _state(self) -> DataFrame:
        if not self.generation:
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(f"{self.folder}/{self.generation}")

    def keys(self) -> DataFrame:
        """``digest, keep_id, copies`` of every live digest."""
        return self._state().where("digest IS NOT NULL").select(
            "digest", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "copies")

    def _change(self, rows: DataFrame, merge) -> None:
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int")
        changed = (rows.withColumn("shard", shard).groupBy("shard")
                   .cogroup(self._state().groupBy("shard")).applyInPandas(merge, STATE))
        changed.write.parquet(f"{self.folder}/{self.generation + 1}")
        self.generation += 1

    def insert(self, digests: DataFrame) -> None:
        """Add rows of ``digest, doc_id``.  The copies of one text are first
        combined in ``PARTS`` parts, so a text that a third of all rows share
        reaches its shard as a few rows."""
        parts = digests.groupBy(
            "digest", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")).agg(
            F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("keep_id"),
            F.count(F.lit(1)).alias("copies"))

        def merge(key, new: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            shard = _Shard(stored)
            for _, part in new.groupby("part", sort=True):
                shard.insert(part)
            return shard.frame(key[0])

        self._change(parts, merge)

    def delete(self, digests: DataFrame) -> None:
        """Remove every ``digest`` given, with all its copies."""
        def merge(key, gone: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            shard = _Shard(stored)
            shard.delete([bytes(d) for d in gone["digest"]])
            return shard.frame(key[0])

        self._change(digests.select("digest").distinct(), merge)


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are
    equal when they are the same after :func:`normalised`; the smallest
    ``doc_id`` stays.  NULL and empty texts are equal to each other.  Rows that
    repeat a ``doc_id`` count as copies, and all rows with the smallest one are
    marked as kept.  A NULL ``doc_id`` comes after all others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "text-digests")
    docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
                ).write.parquet(folder)
    digests = spark.read.parquet(folder)
    index = DigestIndex(spark)
    index.insert(digests)
    joined = join_summary(digests, index.keys(), "digest", "inner")
    return joined.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, that with the smallest ``doc_id``.

    Rows are told apart by id and text, so an id that repeats with another text
    loses neither; of equal rows with one id, one stays.
    """
    groups = exact_groups(docs)
    gone = groups.where("NOT kept").select(F.col("doc_id").alias("__copy"), F.unhex("text_sha256")
                                           .alias("__digest"))
    digest = F.unhex(F.sha2(normalised(docs["text"]), 256))
    kept = docs.join(gone, (digest == F.col("__digest")) & docs["doc_id"].eqNullSafe(F.col("__copy")),
                     "left_anti")
    if groups.where("kept").groupBy("text_sha256").count().where("count > 1").isEmpty():
        return kept
    one = F.unhex(F.sha2(normalised(F.col("text")), 256))
    return kept.withColumn("__digest", one).dropDuplicates(["__digest"]).drop("__digest")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return exact_groups(read_table(spark, base_dir, "documents"))
