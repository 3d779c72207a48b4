"""Links between documents whose word n-grams overlap: a Jaccard join.

MinHash signatures are cut into bands, and documents that agree on a whole band
meet in a shuffle on the band's hash.  How many bands and rows there are follows
from the recall wanted at the threshold.  Every pair that meets is verified on
the full n-gram sets.  Documents with the same set form a class, of which only
one member takes part, so copies are never paired with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import mix, span_hashes, text_slices, window_hashes, words
from strata.operators.graphs import connected
from strata.operators.keys import likely_in
from strata.operators.relational import join_summary
from strata.session import fresh_folder
from strata.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MOST_HASHES = 80
#: Members of a bucket that are compared with each other in one piece.
BLOCK = 512
#: Columns of the membership matrix that are multiplied at once.
COLUMNS = 1 << 13
SHARDS_PER_PARTITION = 8


def banding(threshold: float = THRESHOLD, recall: float = RECALL,
            most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with as many rows as the number of hashes allows, so
    that a pair at the threshold shares a band with probability ``recall``."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def shingles(buf: np.ndarray, offsets: np.ndarray, n: int = WORDS
             ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row as hashes, sorted, and where each row's
    begin.  A text of fewer than ``n`` words has one, all of its words."""
    starts, ends, first = words(buf, offsets)
    codes = span_hashes(buf, starts, ends)
    grams, at = window_hashes(codes, first, n)
    row = np.searchsorted(first, at, "right") - 1
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        whole = np.array([int(mix(np.array([np.bitwise_xor.reduce(
            mix(codes[first[r]:first[r + 1]] + np.arange(count[r], dtype=np.uint64)))],
            np.uint64))[0]) for r in short], np.uint64)
        grams, row = np.concatenate([grams, whole]), np.concatenate([row, short])
    order = np.lexsort([grams, row])
    grams, row = grams[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    grams, row = grams[new], row[new]
    return grams, np.searchsorted(row, np.arange(len(offsets)))


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, the digest of its n-gram set (``low``, ``high``) and the
    hashes of its ``bands``; both NULL for a text without words."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches):
        for batch in batches:
            for lo, hi, buf, offsets in text_slices(batch):
                grams, first = shingles(buf, offsets)
                full = np.flatnonzero(np.diff(first))
                cut = first[full]
                out = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    for k, seed in enumerate(seeds):
                        h = grams * seed
                        h ^= h >> np.uint64(32)
                        least = np.minimum.reduceat(h * seed, cut)
                        out[:, k // rows] = mix(out[:, k // rows] + least)
                digest = _digests(grams, cut)
                ids = batch.column("doc_id").slice(lo, hi - lo)
                flat = pa.array(out.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(full)), pa.array(digest[0].view(np.int64)),
                     pa.array(digest[1].view(np.int64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(0, len(flat) + 1, bands, dtype=np.int32)), flat)],
                    ["doc_id", "low", "high", "bands"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        sign, "doc_id bigint, low bigint, high bigint, bands array<bigint>")


def overlaps(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sorted sets have a Jaccard similarity of ``threshold``."""
    size = np.array([len(s) for s in sets])
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    value, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.full(len(value), -1)
    common = count > 1
    place[common] = np.arange(common.sum())
    column = place[column]
    keep = column >= 0
    row, column = row[keep], column[keep]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for k in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [k, k + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - k)), np.float32)
        part[row[a:b], column[a:b] - k] = 1
        shared += part @ part.T
    union = size[:, None] + size[None, :] - shared
    return shared >= threshold * union - 1e-9


def _local_roots(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over links."""
    root = ids.copy()
    while True:
        least = np.where(linked, root[None, :], root.max()).min(1)
        least = np.minimum(root, least)
        if (least == root).all():
            return root
        root = least


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links within each bucket's pair of blocks.

        A pair counts in the first band on which it agrees, so its link is
        counted once however many buckets it shares."""
        band = table.column("band").to_numpy()
        key = np.stack([table.column(c).to_numpy() for c in ("hash", "left", "right")])
        order = np.lexsort([*key, band])
        key = np.vstack([key, band])[:, order]
        edge = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        out = []
        for a, b in zip(edge, np.append(edge[1:], len(order)), strict=True):
            part = table.take(pa.array(order[a:b]))
            ids = part.column("class_id").to_numpy()
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in part.column("grams")]
            flat = part.column("shared").combine_chunks().flatten().to_numpy()
            shared = flat.reshape(len(ids), -1)
            linked = overlaps(sets, threshold)
            np.fill_diagonal(linked, False)
            for t in range(int(band[order[a]])):
                both = shared[:, t]
                linked &= ~((both[:, None] == both[None, :]) & (both[:, None] != 0))
            left, right = int(key[1, a]), int(key[2, a])
            if left != right:
                side = part.column("block").to_numpy()
                linked &= side[:, None] != side[None, :]
            links = linked @ part.column("copies").to_numpy()
            root = _local_roots(ids, linked)
            some = links > 0
            out.append(np.column_stack([ids, root, links])[some])
        rows = np.concatenate([*out, np.zeros((0, 3), np.int64)])
        return pa.table({"class_id": rows[:, 0], "root": rows[:, 1], "links": rows[:, 2]})
    return verify


def _digests(grams: np.ndarray, cut: np.ndarray) -> list[np.ndarray]:
    """Two sums that stand for each of the sets that begin at ``cut``; none may be empty."""
    return [np.add.reduceat(mix(grams + np.uint64(s)), cut) if len(cut) else np.zeros(0, np.uint64)
            for s in (1, 2)]


def _gram_sets(docs: DataFrame) -> DataFrame:
    """``class_id``, the set's digest and the n-gram set of each text with words."""
    def extract(batches):
        for batch in batches:
            for lo, hi, buf, offsets in text_slices(batch):
                grams, first = shingles(buf, offsets)
                full = np.flatnonzero(np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo).take(pa.array(full)),
                     *[pa.array(d.view(np.int64)) for d in _digests(grams, first[full])],
                     pa.array([grams[first[r]:first[r + 1]].tobytes() for r in full], pa.binary())],
                    ["class_id", "low", "high", "grams"])
    return docs.select("doc_id", "text").mapInArrow(
        extract, "class_id bigint, low bigint, high bigint, grams binary").withColumn(
        "digest", F.concat_ws(":", "low", "high")).drop("low", "high")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """For each row of ``docs`` its near-duplicate class and number of links.

    Returns ``doc_id, class_id, n_links, copy_of``.  Two documents are linked
    when the sets of their five-word n-grams have a Jaccard similarity of at
    least ``threshold``; documents that links join, directly or not, are one
    class, named by its smallest ``doc_id``.  ``copy_of`` is the smallest
    ``doc_id`` with the same set.  Words are separated by white space and
    compared unchanged.  A NULL text or one without words has no links, and a
    NULL ``doc_id`` neither.  Rows that repeat a ``doc_id`` count as copies; if their
    texts differ, one of these is compared and the others have no links.
    """
    spark = docs.sparkSession
    bands, rows = banding(threshold, recall)

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    signed = stored(signatures(docs, bands, rows).withColumn(
        "digest", F.concat_ws(":", "low", "high")).drop("low", "high"), "signatures")
    # an id that repeats with several texts takes part with one of them
    several = signed.groupBy(F.col("doc_id").alias("id")).agg(
        F.min("digest").alias("one"), F.max("digest").alias("other")).where("one <> other")
    single = signed if several.isEmpty() else signed.join(
        several, F.col("doc_id") == F.col("id"), "left").where("one IS NULL OR digest = one")
    classes = stored(single.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")), "classes")

    # buckets of at least two classes; those with the same members count once
    banded = classes.select("class_id", F.posexplode("bands").alias("band", "hash"))
    buckets = (banded.groupBy("band", "hash")
               .agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("class_id")
                    .cast("decimal(20,0)")).alias("content"))
               .where("members > 1").groupBy("content", "members")
               .agg(F.min(F.struct("band", "hash")).alias("b"))
               .select(F.col("b.band").alias("b_band"), F.col("b.hash").alias("b_hash"),
                       F.ceil(F.col("members") / F.lit(BLOCK)).cast("int").alias("blocks")))
    held = stored(banded.join(buckets, (F.col("band") == F.col("b_band"))
                              & (F.col("hash") == F.col("b_hash")))
                  .select("class_id", "band", "hash", "blocks"), "buckets")

    texts = likely_in(docs.select("doc_id", "text"), held.select(F.col("class_id")
                      .alias("doc_id")), "doc_id")
    shared = held.groupBy("class_id").agg(F.map_from_entries(F.collect_list(
        F.struct("band", "hash"))).alias("by_band"))
    members = shared.join(classes.select("class_id", "copies", "digest"), "class_id").select(
        "class_id", "copies", "digest", F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.coalesce(
            F.try_element_at("by_band", b), F.lit(0).cast("long"))).alias("shared"))
    sets = members.join(_gram_sets(texts).dropDuplicates(["class_id", "digest"]),
                        ["class_id", "digest"]).drop("digest")
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    placed = (held.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("class_id", "band", "hash", "block", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right")))
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(placed.join(sets, "class_id").withColumn(
        "shard", F.pmod(F.xxhash64("band", "hash", "left", "right"), F.lit(shards)))
        .groupBy("shard").applyInArrow(_verify(threshold),
                                       "class_id bigint, root bigint, links bigint"), "links")
    roots = connected(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    named = (classes.select("digest", F.col("class_id").alias("copy_of"), "copies")
             .join(links.withColumnRenamed("class_id", "l"), F.col("copy_of") == F.col("l"), "left")
             .join(roots, F.col("copy_of") == F.col("id"), "left")
             .select("digest", "copy_of", F.coalesce("root", "copy_of").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    linked = join_summary(signed.select("doc_id", "digest"), named, "digest").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"))
    alone = docs.select("doc_id").join(signed.select(F.col("doc_id").alias("s")).distinct(),
                                       F.col("doc_id") == F.col("s"), "left_anti")
    return linked.unionByName(alone.select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("doc_id").alias("copy_of")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id.

    An id that repeats is dropped only if all its rows are copies of others.
    """
    extra = near_duplicates(docs, threshold).groupBy(F.col("doc_id").alias("__extra")).agg(
        F.min(F.col("doc_id") != F.col("class_id")).alias("__all")).where("__all")
    return docs.join(extra, docs["doc_id"] == F.col("__extra"), "left_anti")


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
