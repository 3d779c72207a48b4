"""Co-purchase recommenders.

Customer and basket sets are distinct ``(owner, part)`` rows, stored once because
several steps read them.  :func:`strata.operators.relational.count_overlaps` counts
what two owners share; a part or an owner with very many rows is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import (closest_overlap, count_overlaps, greatest_before,
                                         number_within)
from strata.session import stored
from strata.sources.tables import Tables

#: Part recommended to a basket with no eligible earlier basket.
DEFAULT_PART = 4


def customer_sets(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct ``(cust, part)``: the parts on each customer's orders."""
    o = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    li = lineitem.where(F.col("l_partkey").isNotNull()).select("l_orderkey", "l_partkey")
    return (li.join(o, li["l_orderkey"] == o["o_orderkey"], "inner")
            .select(F.col("o_custkey").alias("cust"), F.col("l_partkey").alias("part"))
            .distinct())


def user_pair_overlap(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Ordered customer pairs sharing at least one part, with the number of
    shared parts."""
    overlaps = count_overlaps(stored(customer_sets(orders, lineitem), "customer-sets"), "cust", "part")
    return overlaps.select(F.col("a").alias("cust_a"), F.col("b").alias("cust_b"), "shared")


def recommend_from_neighbour(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """For each customer, the parts of the most similar other customer that
    the customer lacks.  A candidate shares at least one part and owns one
    more; the most shared parts win, ties to the smaller id."""
    sets = stored(customer_sets(orders, lineitem), "customer-sets")
    nb = closest_overlap(sets, "cust", "part").select(
        F.col("a").alias("cust"), F.col("b").alias("neighbour"), "shared")
    v_parts = sets.select(F.col("cust").alias("neighbour"), "part")
    offered = nb.join(v_parts, "neighbour")
    return (offered.join(sets, ["cust", "part"], "left_anti")
            .select("cust", "neighbour", "shared", "part"))


def recommend_one_item(orders: DataFrame, lineitem: DataFrame,
                       default_part: int = DEFAULT_PART) -> DataFrame:
    """Per basket, one part from the strictly earlier baskets overlapping it
    best: the largest part they hold that the basket lacks.  With no such
    basket, ``default_part`` unless the basket already holds it.

    Most baskets share no more than one part with any earlier one.  All other parts
    of those earlier baskets are then new to the basket, so a running maximum per
    part answers them, and only the rest have their best overlaps expanded.
    """
    # baskets are named by their place in the order of date (NULL first) and key; an order
    # that is listed several times keeps its copies, in one place
    listed = orders.groupBy("o_orderkey", "o_orderdate").agg(F.count(F.lit(1)).alias("copies"))
    baskets = stored(number_within(
        listed.withColumn("all", F.lit(0)), "all",
        [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey")], "basket")
        .select("o_orderkey", F.col("basket").cast("long").alias("basket"),
                F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")), "baskets")
    lines = lineitem.where(F.col("l_partkey").isNotNull()).select(
        "l_orderkey", F.col("l_partkey").alias("part"))
    sets = stored(lines.join(baskets, lines["l_orderkey"] == baskets["o_orderkey"])
                  .select("o_orderkey", "basket", "copy", "part").distinct()
                  .select("basket", "part"), "basket-sets")
    most = sets.groupBy("basket").agg(F.max("part").alias("most"), F.count(F.lit(1)).alias("size"))
    below = (sets.join(most, "basket").where("part < most").groupBy("basket")
             .agg(F.max("part").alias("second")))
    # with each part, the largest other part of its basket
    others = stored(sets.join(most, "basket").join(below, "basket", "left").select(
        "basket", "part", F.when(F.col("part") < F.col("most"), F.col("most"))
        .otherwise(F.col("second")).alias("other")), "basket-parts")

    overlaps = stored(count_overlaps(sets, "basket", "part", both=False, least=2), "basket-overlaps")
    several = overlaps.select(F.col("a").alias("basket")).distinct()
    picked = [greatest_before(others, "part", "basket", "other", "offer")
              .groupBy("basket").agg(F.max("offer").alias("part"))
              .join(several, "basket", "left_anti")]

    # an earlier basket is eligible when it holds a part that the basket lacks
    eligible = overlaps.join(most, F.col("b") == F.col("basket")).where("shared < size").select(
        F.col("a").alias("basket"), "b", "shared")
    best = eligible.groupBy("basket").agg(F.max("shared").alias("shared"))
    offered = (eligible.join(best, ["basket", "shared"], "left_semi")
               .join(sets.select(F.col("basket").alias("b"), "part"), "b"))
    picked.append(offered.join(sets, ["basket", "part"], "left_anti")
                  .groupBy("basket").agg(F.max("part").alias("part")))

    # some hold all of every basket they share several parts with; one shared part counts then
    rest = several.join(best, "basket", "left_anti").join(sets, "basket")
    earlier = others.select(F.col("basket").alias("b"), F.col("part").alias("p"), "other")
    met = rest.join(earlier, (F.col("part") == F.col("p")) & (F.col("b") < F.col("basket")))
    picked.append(met.groupBy("basket", "b").agg(F.count(F.lit(1)).alias("shared"),
                                                 F.max("other").alias("other"))
                  .where("shared = 1").groupBy("basket").agg(F.max("other").alias("part")))

    chosen = picked[0].unionByName(picked[1]).unionByName(picked[2]).where("part IS NOT NULL")
    holds_default = sets.where(F.col("part") == default_part).select("basket", F.lit(True).alias("holds"))
    found = baskets.join(chosen, "basket", "left").join(holds_default, "basket", "left")
    return found.where("part IS NOT NULL OR holds IS NULL").select(
        "o_orderkey", F.coalesce("part", F.lit(default_part).cast("long")).alias("part"),
        F.col("part").isNull().alias("from_default"))


def user_pair_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_pair_overlap(t.orders, t.lineitem)


def recommend_from_neighbour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend_from_neighbour(t.orders, t.lineitem)


def recommend_one_item_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return recommend_one_item(t.orders, t.lineitem)


# ---------------------------------------------------------------------------
# The recommenders stated in DuckDB SQL over the raw tables, used by the
# tests as a brute-force statement of the results.
# ---------------------------------------------------------------------------
_SETS_SQL = """SELECT DISTINCT o_custkey AS cust, l_partkey AS part
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL"""

USER_PAIR_OVERLAP_SQL = f"""
WITH s AS ({_SETS_SQL})
SELECT a.cust AS cust_a, b.cust AS cust_b, count(*) AS shared
FROM s a JOIN s b ON a.part = b.part AND a.cust <> b.cust GROUP BY 1, 2
"""

RECOMMEND_FROM_NEIGHBOUR_SQL = f"""
WITH s AS ({_SETS_SQL}),
ov AS (SELECT a.cust AS u, b.cust AS v, count(*) AS shared
       FROM s a JOIN s b ON a.part = b.part AND a.cust <> b.cust GROUP BY 1, 2),
sz AS (SELECT cust, count(*) AS n FROM s GROUP BY cust),
nb AS (SELECT ov.* FROM ov JOIN sz ON sz.cust = ov.v WHERE ov.shared < sz.n
       QUALIFY row_number() OVER (PARTITION BY ov.u ORDER BY ov.shared DESC, ov.v) = 1)
SELECT nb.u AS cust, nb.v AS neighbour, nb.shared, s.part
FROM nb JOIN s ON s.cust = nb.v
WHERE NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.cust = nb.u AND s2.part = s.part)
"""

RECOMMEND_ONE_ITEM_SQL = """
WITH bp AS (SELECT DISTINCT l_orderkey AS k, l_partkey AS part FROM lineitem
            WHERE l_partkey IS NOT NULL),
o AS (SELECT o_orderkey AS k, o_orderdate AS d FROM orders),
kp AS (SELECT bp.k, bp.part, o.d FROM bp JOIN o ON bp.k = o.k),
sh AS (SELECT b.k AS bk, e.k AS ek, count(*) AS shared
       FROM kp b JOIN kp e ON b.part = e.part AND (
            (e.d IS NULL AND b.d IS NOT NULL)
         OR (e.d < b.d)
         OR ((e.d = b.d OR (e.d IS NULL AND b.d IS NULL)) AND e.k < b.k))
       GROUP BY 1, 2),
sz AS (SELECT k, count(*) AS n FROM bp GROUP BY k),
el AS (SELECT sh.* FROM sh JOIN sz ON sz.k = sh.ek WHERE sh.shared < sz.n),
top AS (SELECT * FROM el QUALIFY shared = max(shared) OVER (PARTITION BY bk)),
pool AS (SELECT top.bk, max(bp.part) AS part FROM top JOIN bp ON bp.k = top.ek
         WHERE NOT EXISTS (SELECT 1 FROM bp b2 WHERE b2.k = top.bk AND b2.part = bp.part)
         GROUP BY top.bk)
SELECT o.k AS o_orderkey, coalesce(pool.part, 4) AS part, pool.part IS NULL AS from_default
FROM o LEFT JOIN pool ON pool.bk = o.k
WHERE NOT (pool.part IS NULL AND EXISTS (SELECT 1 FROM bp WHERE bp.k = o.k AND bp.part = 4))
"""
