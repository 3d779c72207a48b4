"""Runnable mart jobs over a folder of raw tables.

Each function takes ``(spark, base_dir)``, runs one window load into a
fresh warehouse database and serving store (an empty target), and returns
the rows the target holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.plans import marts
from strata.sources.documents import DocumentStore
from strata.sources.tables import Tables
from strata.sources.warehouse import Warehouse

#: The run window the published mart jobs use unless told otherwise.
MART_WINDOW = DayWindow("20240401", "20240415")


def _run(spark: SparkSession, base_dir: str, name: str,
         window: DayWindow) -> marts.MartOutput:
    t = Tables(spark, base_dir)
    return marts.run_mart(name, t, window, Warehouse(spark), DocumentStore(spark))


def props_income_detail(spark: SparkSession, base_dir: str,
                        window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "props_income", window).detail


def props_income_brief(spark: SparkSession, base_dir: str,
                       window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "props_income", window).brief


def props_income_serving(spark: SparkSession, base_dir: str,
                         window: DayWindow = MART_WINDOW) -> DataFrame:
    """The detail collection's documents for the window, read back."""
    t = Tables(spark, base_dir)
    store = DocumentStore(spark)
    marts.run_mart("props_income", t, window, Warehouse(spark), store)
    docs = store.read("unique_prop_income.detail").where(window.has_text("dt"))
    return docs.select(*[dst for dst, _ in marts.PROPS_SERVING])


VOUCHER_SERVING_COLUMNS = ["gameId", "gameCode", "date", "packageTypeId", "fromAppId",
                           "fromAppCode", "osType", "recommendRelation", "dt",
                           "relateGameId", "relateGameCode", "packageTypeName", "count"]


def voucher_spend_serving(spark: SparkSession, base_dir: str,
                          window: DayWindow = MART_WINDOW) -> DataFrame:
    """The voucher mart's detail documents for the window, read back from
    the serving store: serving names, -1 for missing ids, '' for missing
    text (a single space for the source app code), 0 for missing counts."""
    t = Tables(spark, base_dir)
    store = DocumentStore(spark)
    marts.run_mart("voucher_spend", t, window, Warehouse(spark), store)
    docs = store.read("voucher.detail").where(window.has_text("dt"))
    return docs.select(*VOUCHER_SERVING_COLUMNS)


def _serving_documents(spark: SparkSession, base_dir: str, name: str,
                       window: DayWindow) -> DataFrame:
    """Publish mart ``name`` for the window and read its detail documents
    back from the serving store."""
    spec = marts.MARTS[name]
    store = DocumentStore(spark)
    marts.run_mart(name, Tables(spark, base_dir), window, Warehouse(spark), store)
    return store.read(f"{spec.collection}.detail").where(window.has_text("dt"))


def silver_flow_serving(spark: SparkSession, base_dir: str,
                        window: DayWindow = MART_WINDOW) -> DataFrame:
    """Silver mart detail documents (collection ``silver``)."""
    return _serving_documents(spark, base_dir, "silver_flow", window)


def coupon_spend_serving(spark: SparkSession, base_dir: str,
                         window: DayWindow = MART_WINDOW) -> DataFrame:
    """Coupon mart detail documents (collection ``coupon``)."""
    return _serving_documents(spark, base_dir, "coupon_spend", window)


def cash_reward_spend_serving(spark: SparkSession, base_dir: str,
                              window: DayWindow = MART_WINDOW) -> DataFrame:
    """Cash reward mart detail documents (collection ``rmb``)."""
    return _serving_documents(spark, base_dir, "cash_reward_spend", window)


def common_props_spend_serving(spark: SparkSession, base_dir: str,
                               window: DayWindow = MART_WINDOW) -> DataFrame:
    """Common prop mart detail documents (collection ``common_prop_cost``)."""
    return _serving_documents(spark, base_dir, "common_props_spend", window)


def voucher_spend_detail(spark: SparkSession, base_dir: str,
                         window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "voucher_spend", window).detail


def voucher_spend_brief(spark: SparkSession, base_dir: str,
                        window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "voucher_spend", window).brief


def silver_flow_detail(spark: SparkSession, base_dir: str,
                       window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "silver_flow", window).detail


def silver_flow_brief(spark: SparkSession, base_dir: str,
                      window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "silver_flow", window).brief


def cash_reward_spend_detail(spark: SparkSession, base_dir: str,
                             window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "cash_reward_spend", window).detail


def cash_reward_spend_brief(spark: SparkSession, base_dir: str,
                            window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "cash_reward_spend", window).brief


def common_props_spend_detail(spark: SparkSession, base_dir: str,
                              window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "common_props_spend", window).detail


def common_props_spend_brief(spark: SparkSession, base_dir: str,
                             window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "common_props_spend", window).brief


def coupon_spend_detail(spark: SparkSession, base_dir: str,
                        window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "coupon_spend", window).detail


def coupon_spend_brief(spark: SparkSession, base_dir: str,
                       window: DayWindow = MART_WINDOW) -> DataFrame:
    return _run(spark, base_dir, "coupon_spend", window).brief


def mart_consistency_audit(spark: SparkSession, base_dir: str,
                           window: DayWindow = MART_WINDOW) -> DataFrame:
    """Audit the six marts for the window as one plan.

    Each mart's brief is rolled up from its detail inside the same plan, so
    Spark reuses the detail's shuffle for both levels and the whole audit
    is a single distributed job with no writes.  To audit what a run
    published instead, pass the stored tables to
    :func:`strata.plans.marts.mart_consistency_audit`.
    """
    t = Tables(spark, base_dir)
    outputs = {}
    for name, spec in marts.MARTS.items():
        detail = marts.build_detail(name, t, window)
        outputs[name] = marts.MartOutput(detail, marts.roll_up(detail, spec.amounts))
    return marts.mart_consistency_audit(outputs)


def game_daily_balance(spark: SparkSession, base_dir: str,
                       window: DayWindow = MART_WINDOW) -> DataFrame:
    """Prop income and giveaways per game and day, from five marts in one plan."""
    t = Tables(spark, base_dir)
    names = {mart for mart, _ in marts.BALANCE_AMOUNTS.values()}
    return marts.game_daily_balance({n: marts.build_detail(n, t, window) for n in names},
                                    t.game_catalog)


BRIEF_DOCUMENT = (
    "collection string, gameId int, gameCode string, date int, propId int, propName string, "
    "operateId int, operateName string, type string, itemId int, itemName string, packageTypeId int, "
    "packageTypeName string, fromAppId int, fromAppCode string, osType int, recommendRelation int, "
    "money bigint, silvers bigint, value bigint, count bigint, dt string")


def mart_brief_documents(spark: SparkSession, base_dir: str,
                         window: DayWindow = MART_WINDOW) -> DataFrame:
    """The brief documents of all six marts for the window, read back from the serving
    store and put side by side; fields that a collection lacks are NULL."""
    tables, warehouse, store = Tables(spark, base_dir), Warehouse(spark), DocumentStore(spark)
    documents = spark.createDataFrame([], BRIEF_DOCUMENT)
    for name, spec in marts.MARTS.items():
        marts.run_mart(name, tables, window, warehouse, store)
        brief = store.read(f"{spec.collection}.brief").where(window.has_text("dt"))
        documents = documents.unionByName(
            brief.withColumn("collection", F.lit(f"{spec.collection}.brief")), allowMissingColumns=True)
    return documents
