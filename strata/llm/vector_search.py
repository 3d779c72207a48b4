"""Exact top-k search over vectors by distributed histogram selection.

Every query is scored against every candidate, in blocks.  The scores are not
stored: each pass counts them in a histogram for each query and narrows the
range that holds the k-th highest score, until that score is known exactly.  A
last pass keeps the candidates above it and, of those equal to it, the ones
with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import fresh_folder
from strata.sources.tables import read_table

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES = 2048
QUERIES = 2048
#: Scores of one product of blocks that are held at once.
SCORES_AT_ONCE = 1 << 21
#: Each pass divides a range into two to this power bins.
BIN_BITS = 11
SCALE = 256


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, or NULL for a vector that is
    NULL or has a component that is NULL, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(
        vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")))


def _in_blocks(vectors: DataFrame, size: int, folder: str) -> DataFrame:
    """Write ``id, v`` as blocks of ``size`` vectors of one length at most."""
    def pack(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            v = batch.column("v")
            lengths = v.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            flat = v.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            out = []
            for dim in np.unique(lengths):
                rows = np.flatnonzero(lengths == dim)
                for k in range(0, len(rows), size):
                    part = rows[k:k + size]
                    at = (ends[part][:, None] + np.arange(dim)).ravel()
                    out.append((int(dim), ids[part].astype(np.int64).tobytes(),
                                flat[at].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True),
                                                    (pa.int32(), pa.binary(), pa.binary()),
                                                    strict=True)], ["dim", "ids", "data"])

    vectors.mapInArrow(pack, "dim int, ids binary, data binary").withColumn(
        "block", F.monotonically_increasing_id()).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _scores(c: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products, queries down and candidates across, without rounding."""
    bound = float(np.abs(c).max(initial=0)) * float(np.abs(q).max(initial=0)) * c.shape[1]
    if bound < 2.0 ** 53:
        return (q.astype(np.float64) @ c.astype(np.float64).T).astype(np.int64)
    return q @ c.T


def _products(left: pa.Table, right: pa.Table):
    """``(query ids, low, need, candidate ids, scores)`` of a pair of blocks,
    some queries at a time; a query's own row scores below everything."""
    if not left.num_rows or not right.num_rows:
        return
    dim = left.column("dim")[0].as_py()
    ids = np.frombuffer(left.column("ids")[0].as_py(), np.int64)
    c = np.frombuffer(left.column("data")[0].as_py(), np.int64).reshape(len(ids), dim)
    own = right.column("id").to_numpy()
    low, need = right.column("low").to_numpy(), right.column("need").to_numpy()
    flat = right.column("v").combine_chunks().flatten().to_numpy().astype(np.int64)
    q = flat.reshape(len(own), dim)
    step = max(1, SCORES_AT_ONCE // len(ids))
    for k in range(0, len(own), step):
        s = _scores(c, q[k:k + step])
        s[own[k:k + step, None] == ids[None, :]] = np.iinfo(np.int64).min
        yield own[k:k + step], low[k:k + step], need[k:k + step], ids, s


def _histograms(shift: int, width: int):
    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        """Candidates in each bin of ``low .. low + width`` from the top, down to
        the bin where this block alone has enough: lower ones can't hold the
        k-th score."""
        out = [np.zeros((0, 3), np.int64)]
        for own, low, need, _, s in _products(left, right):
            inside = (s >= low[:, None]) & (s < low[:, None] + width)
            bins = np.where(inside, (s - low[:, None]) >> shift, -1)
            most = min(int(need.max()), bins.shape[1])
            top = -np.sort(-np.partition(bins, bins.shape[1] - most, axis=1)[:, -most:], axis=1)
            least = np.take_along_axis(top, np.minimum(need, most)[:, None] - 1, axis=1)
            least = np.where(need[:, None] > most, 0, np.maximum(least, 0))
            row, col = np.nonzero(bins >= least)
            pair, n = np.unique(np.stack([own[row], bins[row, col]], 1), axis=0,
                                return_counts=True)
            out.append(np.column_stack([pair, n]))
        rows = np.concatenate(out)
        return pa.table({"id": rows[:, 0], "bin": rows[:, 1], "n": rows[:, 2]})
    return count


def _hits(left: pa.Table, right: pa.Table) -> pa.Table:
    """Candidates above the k-th score, and the first of those equal to it."""
    out = [np.zeros((0, 3), np.int64)]
    for own, low, need, ids, s in _products(left, right):
        row, col = np.nonzero(s > low[:, None])
        out.append(np.column_stack([own[row], ids[col], s[row, col]]))
        row, col = np.nonzero(s == low[:, None])
        order = np.lexsort([ids[col], row])
        row, col = row[order], col[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < need[row]
        out.append(np.column_stack([own[row], ids[col], s[row, col]])[keep])
    rows = np.concatenate(out)
    return pa.table({"id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and an array column ``vector``; the rows where
    ``is_query`` holds are the queries, and every other row than the query's
    own is its candidate.  Components become integers by :func:`quantised`, so
    scores are exact.  Vectors that it rejects take no part, vectors of another
    length than the query's are no candidates, and rows that repeat a query's
    id aren't either.  Equal scores go to the smaller ``vec_id``.  Returns
    ``query_id, rank, vec_id, score``; a query has fewer than ``k`` rows only
    where it has fewer candidates.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col("vec_id").alias("id"), is_query.alias("asked"),
                             quantised(F.col(vector), scale).alias("v"))
              .where("id IS NOT NULL AND v IS NOT NULL"))
    folder = fresh_folder(spark, "vectors")
    blocks = _in_blocks(usable.select("id", "v"), CANDIDATES, folder)
    largest = usable.select(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    reach = max(1, (largest[0] or 0) * (largest[1] or 0) ** 2)
    queries = usable.where("asked").select("id", "v", F.size("v").alias("dim")).dropDuplicates(
        ["id"])
    groups = max(1, -(-queries.count() // QUERIES))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")
    left = blocks.select("block", "dim", "ids", "data", parts)
    where = spark.read.parquet(folder).select(F.col("block").alias("at"), "dim")

    def against_all(state: DataFrame, step, schema: str) -> DataFrame:
        """Run ``step`` on each pair of a candidate block and a query block."""
        asked = queries.join(state, "id").join(where, "dim").select(
            "at", "part", "id", "v", "low", "need")
        return (left.groupBy("block", "part").cogroup(asked.groupBy("at", "part"))
                .applyInArrow(step, schema))

    width = 2 * reach + 1
    bits = max(0, width.bit_length() - BIN_BITS)
    state = queries.select("id", F.lit(-reach).cast("long").alias("low"),
                           F.lit(k).cast("long").alias("need"))
    while True:
        counts = (against_all(state, _histograms(bits, width), "id bigint, bin bigint, n bigint")
                  .groupBy("id", "bin").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin"))) - F.col("n")
        found = (counts.withColumn("above", above).join(state, "id")
                 .where("above < need AND above + n >= need")
                 .select("id", (F.col("low") + F.col("bin") * F.lit(1 << bits)).alias("new_low"),
                         (F.col("need") - F.col("above")).alias("new_need")))
        # a query with fewer than k candidates keeps the lowest bound and so all of them
        state = state.join(found, "id", "left").select(
            "id", F.coalesce("new_low", "low").alias("low"),
            F.coalesce("new_need", "need").alias("need"))
        bounds = fresh_folder(spark, "score-bounds")
        state.write.parquet(bounds)
        state = spark.read.parquet(bounds)
        if not bits:
            break
        width, bits = 1 << bits, max(0, bits - BIN_BITS)
    hits = against_all(state, _hits, "id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in the embeddings table."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
