"""Relational building blocks shared by the jobs.

Skew rule followed throughout: a "first row per key" is an aggregate
(``min`` over a struct whose first field is the ordering), not a window.
Aggregates are combined map-side, so a key holding a third of all rows
costs one partial row per task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.packing import packed, unpacked
from strata.session import scratch_root, stored


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str], name: str = "first",
             where: Column | None = None) -> DataFrame:
    """Per key, the values of the row least by ``order`` then ``values``.

    Ordering is ascending with NULLs first in every field, the way Spark
    compares structs.  ``where`` limits the rows considered; keys without
    such rows get a NULL struct.  The result has ``keys`` and a struct
    column ``name`` with fields ``o0, o1, ..`` and the value columns.
    """
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"o{i}")
              for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    s = F.struct(*fields)
    if where is not None:
        s = F.when(where, s)
    return df.groupBy(*keys).agg(F.min(s).alias(name))


def mirror_referrals(df: DataFrame, relation: str = "recom_game_relation",
                     swaps: Sequence[tuple[str, str]] = (
                         ("game_id", "recom_game_id"),
                         ("game_code", "recom_game_code")),
                     referred: int = 3, mirrored: int = 2) -> DataFrame:
    """Each referred row also yields a copy crediting the referring game.

    The copy swaps the played game with the referrer and carries relation
    ``mirrored``; all else is equal.  Done in one pass with ``explode`` over
    a one- or two-element array, so the input is computed once.
    """
    flag = "__mirror"
    out = df.withColumn(flag, F.explode(
        F.when(F.col(relation) == F.lit(referred),
               F.array(F.lit(False), F.lit(True)))
        .otherwise(F.array(F.lit(False)))))
    m = F.col(flag)
    replaced = {}
    for a, b in swaps:
        replaced[a] = F.when(m, F.col(b)).otherwise(F.col(a))
        replaced[b] = F.when(m, F.col(a)).otherwise(F.col(b))
    replaced[relation] = F.when(m, F.lit(mirrored)).otherwise(F.col(relation))
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns]
    return out.select(*cols)


def null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; NULL matches NULL."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, on=cond, how="left_anti")


def membership(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Per distinct non-NULL key: whether it is in ``a`` and in ``b``.

    One aggregation over the tagged union answers union, intersection,
    difference and symmetric difference with a single shuffle.
    """
    tagged = (a.where(F.col(key).isNotNull())
              .select(F.col(key), F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
              .unionByName(b.where(F.col(key).isNotNull())
                           .select(F.col(key), F.lit(False).alias("in_a"),
                                   F.lit(True).alias("in_b"))))
    return tagged.groupBy(key).agg(F.max("in_a").alias("in_a"),
                                   F.max("in_b").alias("in_b"))


def set_union(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return membership(a, b, key).select(key)


def set_intersect(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return membership(a, b, key).where("in_a AND in_b").select(key)


def set_except(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return membership(a, b, key).where("in_a AND NOT in_b").select(key)


def set_symmetric_difference(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return membership(a, b, key).where("in_a <> in_b").select(key)


#: Owners of one member that are paired at a time.
HOT_MEMBER_OWNERS = 1_000

#: Members of one owner whose overlaps a task counts.
HOT_OWNER_MEMBERS = 20_000

#: Pairs of owners that a task holds at a time.
PAIRS_AT_ONCE = 1 << 21

PAIR_COLUMNS = {"a": "<i8", "b": "<i8", "b_size": "<i8"}


def _pair_up(buckets: int, hot_members: int, both: bool, sized: bool):
    """Deal the pairs of owners that meet in a cell to buckets, packed."""
    columns = [c for c in PAIR_COLUMNS if sized or c != "b_size"]

    def pairs_of(cell, owner, size, side):
        # each row meets the later rows of its cell; a cell of two sides pairs only across
        later = np.searchsorted(cell, cell, "right") - np.arange(len(cell)) - 1
        total = np.cumsum(later)
        lo = 0
        while lo < len(cell):
            done = total[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
            count = later[lo:hi]
            x = np.repeat(np.arange(lo, hi), count)
            y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count)
            met = ((side[x] < 0) | (side[x] != side[y])) & (owner[x] != owner[y])
            x, y = x[met], y[met]
            if both:
                x, y = np.concatenate([x, y]), np.concatenate([y, x])
            else:
                less = owner[x] < owner[y]
                x, y = np.where(less, y, x), np.where(less, x, y)
            slices = np.maximum(1, -(-size[x] // hot_members))
            spread = owner[x] * 0x9E3779B1 + np.mod(owner[y], slices) * 0x85EBCA77
            yield np.mod(spread ^ (spread >> 29), buckets), {
                "a": owner[x], "b": owner[y], "b_size": size[y]}
            lo = hi

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, n = None, [], 0

        def flush():
            target = np.concatenate([t for t, _ in waiting])
            yield from packed(target, {c: np.concatenate([v[c] for _, v in waiting])
                                       for c in columns}, "bucket").to_batches()

        for batch in chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                held = rows if held is None else pa.concat_tables([held, rows])
            if held is None or not len(held):
                continue
            keys = [held.column(c).to_numpy() for c in ("member", "low", "high")]
            new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            # the last cell may go on in the next batch
            end = len(held) if batch is None else int(np.append(0, np.flatnonzero(new) + 1)[-1])
            cell = np.append(0, np.cumsum(new))[:end]
            values = [held.column(c).to_numpy()[:end] for c in ("owner", "size", "side")]
            held = held.slice(end)
            for target, pairs in pairs_of(cell, *values):
                waiting.append((target, pairs))
                n += len(target)
                if n >= PAIRS_AT_ONCE:
                    yield from flush()
                    waiting, n = [], 0
        if n:
            yield from flush()
    return deal


def _count_pairs(both: bool, least: int, closest: bool):
    def count(table: pa.Table) -> pa.Table:
        """How often each pair of the bucket met; with ``closest``, each ``a``'s best only."""
        got = unpacked(table, {c: k for c, k in PAIR_COLUMNS.items() if c in table.column_names})
        order = np.lexsort([got["b"], got["a"]])
        a, b = got["a"][order], got["b"][order]
        cut = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
        shared = np.diff(np.append(cut, len(a)))
        keep = shared >= least
        if closest:
            keep &= shared < got["b_size"][order][cut]
        a, b, shared = a[cut][keep], b[cut][keep], shared[keep]
        if closest and len(a):
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            most = np.repeat(np.maximum.reduceat(shared, first), np.diff(np.append(first, len(a))))
            best = np.flatnonzero(shared == most)
            best = best[np.append(True, a[best[1:]] != a[best[:-1]])]
            a, b, shared = a[best], b[best], shared[best]
        elif both:
            a, b, shared = np.append(a, b), np.append(b, a), np.append(shared, shared)
        return pa.table({"a": a, "b": b, "shared": shared})
    return count


def _overlaps(sets: DataFrame, owner: str, member: str, hot_owners: int, hot_members: int,
              both: bool = False, least: int = 1, closest: bool = False) -> DataFrame:
    spark = sets.sparkSession
    spans = lambda rows, most: F.ceil(rows / F.lit(most)).cast("int")
    held = stored(sets.groupBy(F.col(member).alias("__m")).agg(F.count(F.lit(1)).alias("__n")),
                  "member-owners")
    pairs = held.agg(F.sum(F.col("__n").cast("double") * (F.col("__n") - 1))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                  int(pairs / (1 if closest else 2) / PAIRS_AT_ONCE)) * 2 + 1
    sizes = sets.groupBy(F.col(owner).alias("__o")).agg(F.count(F.lit(1)).alias("__size"))
    rows = sets.select(F.col(owner).cast("long").alias("owner"), F.col(member).alias("__member"))
    if closest:
        rows = join_summary(rows, sizes.withColumnRenamed("__o", "owner"), "owner", "inner")
    else:  # only the sizes of very large sets matter, and those are few
        large = F.broadcast(sizes.where(F.col("__size") > hot_members))
        rows = rows.join(large, F.col("owner") == F.col("__o"), "left")
    common = F.broadcast(held.where(F.col("__n") > hot_owners).select(
        "__m", spans(F.col("__n"), hot_owners).alias("__lists")))
    lists = F.coalesce("__lists", F.lit(1))
    mine, other = F.pmod(F.xxhash64("owner"), lists).cast("int"), F.col("__other")
    cells = (rows.join(common, F.col("__member") == F.col("__m"), "left")
             .withColumn("__mine", mine)
             .withColumn("__other", F.explode(F.sequence(F.lit(0), lists - 1)))
             .select(F.col("__member").alias("member"),
                     F.least("__mine", other).alias("low"), F.greatest("__mine", other).alias("high"),
                     "owner", F.coalesce("__size", F.lit(1)).alias("size"),
                     F.when(F.col("__mine") == other, -1).otherwise(
                         (F.col("__mine") > other).cast("int")).alias("side")))
    cell = ["member", "low", "high"]
    packs = (cells.where("member IS NOT NULL AND owner IS NOT NULL")
             .repartition(*cell).sortWithinPartitions(*cell)
             .mapInArrow(_pair_up(buckets, hot_members, closest, closest),
                         "bucket int, a binary, b binary" + ", b_size binary" * closest))
    return packs.groupBy("bucket").applyInArrow(
        _count_pairs(both, least, closest), "a bigint, b bigint, shared bigint")


def count_overlaps(sets: DataFrame, owner: str, member: str, both: bool = True, least: int = 1,
                   hot_owners: int = HOT_MEMBER_OWNERS,
                   hot_members: int = HOT_OWNER_MEMBERS) -> DataFrame:
    """``a, b, shared`` for owners that share at least ``least`` members: how many of the
    distinct ``(owner, member)`` rows, both integers, they have in common.  Without
    ``both``, only the pairs with ``a > b``.

    The owners of a member are paired where they meet.  Each pair travels once, packed
    with others, to the bucket that counts it, and the number of buckets follows that of
    pairs, so none outgrows a task.  A member with very many owners is paired in cells of
    about ``hot_owners`` on either side, and an owner with over ``hot_members`` members
    is counted in several buckets.
    """
    return _overlaps(sets, owner, member, hot_owners, hot_members, both=both, least=least)


def closest_overlap(sets: DataFrame, owner: str, member: str,
                    hot_owners: int = HOT_MEMBER_OWNERS,
                    hot_members: int = HOT_OWNER_MEMBERS) -> DataFrame:
    """``a, b, shared`` with, for each owner ``a``, the ``b`` that shares most members with
    it among those that also have others; ties go to the smaller ``b``.

    It works as :func:`count_overlaps`, but a bucket passes on only the best it has.
    """
    best = first_by(_overlaps(sets, owner, member, hot_owners, hot_members, closest=True),
                    ["a"], [F.negative("shared"), "b"], [])
    return best.select("a", F.col("first.o1").alias("b"), F.negative("first.o0").alias("shared"))


def number_within(df: DataFrame, key: str, order: Sequence[Column],
                  name: str = "seq", partitions: int | None = None) -> DataFrame:
    """``row_number()`` per ``key`` in ``order``, without putting a whole
    key in one task.

    Rows are range-partitioned on ``(key, *order)``, so a key holding a
    third of all rows spans several partitions, and checkpointed so the
    range boundaries stay fixed.  Each (partition, key) slice is numbered
    on its own; the slice's offset is the size of the key's slices in
    earlier partitions, summed over at most one row per partition.
    ``order`` must make rows of one key distinct for the numbering to be
    deterministic.  Rows with a NULL key are returned unnumbered.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__pid"
    ranged = (df.where(F.col(key).isNotNull())
              .repartitionByRange(n, F.col(key), *order)
              .withColumn(pid, F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(name, F.row_number().over(
        Window.partitionBy(pid, key).orderBy(*order)))
    sizes = ranged.groupBy(pid, key).agg(F.count(F.lit(1)).alias("__slice"))
    before = Window.partitionBy(key).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(pid, key, F.coalesce(F.sum("__slice").over(before), F.lit(0))
                           .alias("__offset"))
    out = local.join(offsets, [pid, key]).withColumn(name, F.col(name) + F.col("__offset"))
    return out.drop(pid, "__offset")


def greatest_before(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the rows of the same ``key`` that come
    strictly earlier in ``order``, NULL for the first.

    As in :func:`number_within`, a key may span many tasks: each slice of it keeps its
    own running maximum, and slices before it add one value each.  ``order`` must be
    unique within a key.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n, pid = int(spark.conf.get("spark.sql.shuffle.partitions")), "__pid"
    ranged = (df.repartitionByRange(n, key, order).withColumn(pid, F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    own = F.max(value).over(earlier(Window.partitionBy(pid, key).orderBy(order)))
    slices = ranged.groupBy(pid, key).agg(F.max(value).alias("__most"))
    before = slices.select(pid, key, F.max("__most").over(
        earlier(Window.partitionBy(key).orderBy(pid))).alias("__before"))
    return (ranged.withColumn("__own", own).join(before, [pid, key])
            .withColumn(name, F.greatest("__own", "__before")).drop(pid, "__own", "__before"))


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key;
    the rest of both are kept.  A NULL key matches a NULL key."""
    kept = null_safe_anti(current, updates, keys)
    return kept.unionByName(updates.select(*current.columns))


def rank_grouped(df: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                 order: str, name: str = "rank") -> DataFrame:
    """Number each key's distinct attribute combinations by their earliest
    ``order`` value (1 = first seen), ties broken by the attributes.

    Combinations are reduced to one row each by a combined aggregate before
    the window, so the window sorts combinations, not raw rows.
    """
    combos = df.groupBy(*keys, *attrs).agg(F.min(order).alias(order))
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last(),
                                          *[F.col(a).asc_nulls_first() for a in attrs])
    return combos.withColumn(name, F.row_number().over(w))


def join_summary(rows: DataFrame, summary: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row for each ``key``.

    A summary made by grouping is already partitioned by the key, and Spark
    then can't split the partition of a hot key.  Deriving the key anew makes
    both sides exchange their rows for the join, which lets adaptive execution
    split the side that is skewed.
    """
    kind = dict(summary.dtypes)[key]
    fresh = (F.concat(F.col(key), F.lit("").cast(kind)) if kind in ("string", "binary")
             else F.col(key).bitwiseXOR(F.lit(0).cast(kind)))
    right = summary.select(fresh.alias("__key"), *[c for c in summary.columns if c != key])
    return rows.join(right, F.col(key) == F.col("__key"), how).drop("__key")
