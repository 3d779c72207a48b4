"""Screening of the revenue feeds before the marts read them.

A row whose game, package, day, goods or item is unknown is lost by a mart's
inner join or stays without a label.  Such rows go to a quarantine folder per
feed, whole and with the rules they break, for repair and reloading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import wall_clock
from strata.plans import dimensions
from strata.plans.marts import DIRECT_PROP_PRODUCT
from strata.session import fresh_folder
from strata.sources.tables import Tables

RULES = "broken_rules"


@dataclass(frozen=True)
class Feed:
    """Where a feed keeps the values that the rules look at."""

    row_id: str
    game: str = "game"
    package: str = "pkgtype"
    day: str = "date"
    goods: str | None = None
    item: str | None = None
    #: Rows that the goods rule applies to; all if not given.
    goods_rows: str = "true"


FEEDS = {
    "mall_sales": Feed("sale_id", goods="goodsid"),
    "pay_orders": Feed("pay_id", day="paydate", goods="gamegoodsid",
                       goods_rows=f"coalesce(product = {DIRECT_PROP_PRODUCT}, false)"),
    "reward_grants": Feed("grant_id", item="item"),
    "coupon_ops": Feed("op_log_id"),
    "voucher_issues": Feed("voucher_id"),
    "silver_ledger": Feed("ledger_id", game="game_id", package="package_type_id"),
}


def dictionaries(games: DataFrame, enums: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """The known ids of each rule that looks one up, as distinct ``id`` rows."""
    known = {
        "game": games.select(F.col("game_id").alias("id")),
        "package": enums.where(F.col("enum_type") == "pkgtype").select(
            F.col("enum_key").alias("id")),
        "goods": dimensions.goods_dimension(pages).select(F.col("goods_id").alias("id")),
        "item": dimensions.items_dimension(pages).select(F.col("item_id").alias("id")),
    }
    return {rule: ids.where("id IS NOT NULL").distinct() for rule, ids in known.items()}


def broken_rows(rows: DataFrame, feed: Feed, known: dict[str, DataFrame]) -> DataFrame:
    """The feed's rows that break a rule, with the names of those rules.  A
    missing value breaks its rule."""
    columns = rows.columns
    broken: list[Column] = [F.when(wall_clock(F.col(feed.day), F.lit(0)).isNull(), F.lit("day"))]
    for rule, ids in known.items():
        column = getattr(feed, rule)
        if column is None:
            continue
        found = ids.select(F.col("id").alias(f"__{rule}"))
        rows = rows.join(found, F.col(column) == F.col(f"__{rule}"), "left")
        applies = F.expr(feed.goods_rows) if rule == "goods" else F.lit(True)
        broken.append(F.when(F.col(f"__{rule}").isNull() & applies, F.lit(rule)))
    return (rows.select(*columns, F.array_compact(F.array(*broken)).alias(RULES))
            .where(F.size(RULES) > 0))


def screen_feeds(feeds: dict[str, DataFrame], known: dict[str, DataFrame],
                 quarantine: str) -> DataFrame:
    """Write each feed's failing rows below ``quarantine`` and list, once each,
    the feed, row and rule of every failure."""
    spark = next(iter(feeds.values())).sparkSession
    failures = None
    for name, rows in feeds.items():
        folder = f"{quarantine}/{name}"
        broken_rows(rows, FEEDS[name], known).write.parquet(folder)
        part = spark.read.parquet(folder).select(
            F.lit(name).alias("feed"), F.col(FEEDS[name].row_id).cast("long").alias("row_id"),
            F.explode(RULES).alias("rule"))
        failures = part if failures is None else failures.unionByName(part)
    return failures.distinct()


def screen_revenue_feeds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return screen_feeds({name: getattr(t, name) for name in FEEDS},
                        dictionaries(t.game_catalog, t.enum_dict, t.catalog_pages),
                        fresh_folder(spark, "quarantine"))


def _feed_sql(name: str, feed: Feed) -> str:
    known = {"game": "SELECT game_id FROM game_catalog",
             "package": "SELECT enum_key FROM enum_dict WHERE enum_type = 'pkgtype'",
             "goods": f"SELECT goods_id FROM ({dimensions.GOODS_DIMENSION_SQL}) g",
             "item": f"SELECT item_id FROM ({dimensions.ITEMS_DIMENSION_SQL}) i"}
    tests = {rule: f"NOT coalesce({getattr(feed, rule)} IN ({ids}), false)"
             for rule, ids in known.items() if getattr(feed, rule)}
    if "goods" in tests:
        tests["goods"] += f" AND {feed.goods_rows}"
    tests["day"] = (f"(try_strptime(CAST(\"{feed.day}\" AS VARCHAR), '%Y%m%d') IS NULL"
                    f" OR length(CAST(\"{feed.day}\" AS VARCHAR)) <> 8)")
    return " UNION ".join(f"SELECT '{name}' AS feed, {feed.row_id} AS row_id, '{rule}' AS rule "
                          f"FROM {name} WHERE {test}" for rule, test in tests.items())


#: The failures stated in DuckDB SQL, used by the tests.
SCREEN_REVENUE_FEEDS_SQL = " UNION ".join(_feed_sql(n, f) for n, f in FEEDS.items())
