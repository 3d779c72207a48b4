"""Graphs given as tables of links: connected components, and influence along links.

Both work in rounds.  A round's result is written to the shared folder, so plans stay
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import join_summary
from strata.session import fresh_folder


def connected(edges: DataFrame) -> DataFrame:
    """``id, root`` for each id in ``edges`` (``a``, ``b``), where ``root`` is
    the smallest id of its component.

    Large-star and small-star steps take turns: first every id links its greater
    neighbours to the least one, then its lesser neighbours and itself.  The links
    of a component end as a star around its root, after a number of rounds that
    grows with the logarithm of its size, whatever the order of its ids.  A round's
    links are written to the shared folder, and rounds end when no link changes.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "components")
        df.distinct().write.parquet(folder)
        return spark.read.parquet(folder)

    def state(df: DataFrame):
        code = F.xxhash64("high", "low").cast("decimal(38,0)")
        return df.agg(F.count(F.lit(1)), F.sum(code)).first()

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")))
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        large = stored(join_summary(both.where("low > high"), least, "high", "inner").select(
            F.col("low").alias("high"), F.col("least").alias("low")))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = join_summary(large, least, "high", "inner").where("low <> least").select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(small.unionByName(least.withColumnRenamed("least", "low")))
        before, now = now, state(links)
    return links.select(F.col("high").alias("id"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("id"), F.col("low").alias("root")).distinct())


def influence(links: DataFrame, passed_on: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """``id, score`` for each id in ``links`` (``source``, ``target``, ``weight``).

    Every id passes the share ``passed_on`` of its score to its sources, in proportion to
    the weights of their links.  The rest, and what ids without a source would pass on,
    goes to all ids alike.  Scores are positive and add up to 1.  Rounds end when the
    scores' changes add up to less than ``precision``.  There must be one row for each
    pair; without links there are no rows.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "influence")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    total = links.groupBy(F.col("target").alias("__id")).agg(F.sum("weight").alias("__total"))
    shares = stored(links.join(total, F.col("target") == F.col("__id")).select(
        "source", "target", (F.col("weight") / F.col("__total")).alias("share")))
    ids = stored(shares.select(F.explode(F.array("source", "target")).alias("id")).distinct())
    n = ids.count()
    scores, change = ids.withColumn("score", F.lit(1 / n if n else 0.0)), float(n > 0)
    while change > precision:
        received = (shares.join(scores, F.col("target") == F.col("id"))
                    .groupBy(F.col("source").alias("__id"))
                    .agg(F.sum(F.col("score") * F.col("share")).alias("received")))
        now = stored(scores.join(received, F.col("id") == F.col("__id"), "left").select(
            "id", F.col("score").alias("before"), F.coalesce("received", F.lit(0.0)).alias("received")))
        given = now.agg(F.sum("received")).first()[0]
        even = (1 - passed_on * given) / n
        scores = now.select("id", (even + passed_on * F.col("received")).alias("score"), "before")
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = scores.drop("before")
    return scores
