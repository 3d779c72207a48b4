"""Revenue marts: daily amounts per game, credited both to the game played
and to the game that referred the player.

Every mart has two levels.  *Detail* keys include the referring game;
*brief* drops it and re-sums.  ``recom_game_relation`` is 1 when no referrer
is named, 3 on the referred game's row and 2 on the mirrored copy credited
to the referrer, so relation 2 repeats relation 3's money and the true total
is relations 1 + 3.

Plan shape shared by all marts: one partition-pruned scan of the fact,
row filters pushed into the scan, a hash aggregation (map-side combined, so
skewed games cost nothing extra), a size-checked broadcast lookup of the
package label on the *aggregated* rows, and the referral mirror as a single
``explode`` over those rows.  Mirroring after grouping gives the same rows
as mirroring before: the swap is one-to-one on the group key and mirrored
rows carry their own relation value, so no two groups merge.

The marts differ in rules that change results, kept as they are:

============  =====================  ==========================  ================
mart          "referred" means       iOS forces package 400      defaults applied
============  =====================  ==========================  ================
props income  referrer id not NULL   no                          at serving only
voucher       referrer id not NULL   no                          none
silver        id, or code not blank  after grouping              after mirroring
cash reward   referrer id not NULL   before grouping             before mirroring
common props  referrer id not NULL   before grouping             before mirroring
coupon        id, or code not blank  before grouping             after mirroring
============  =====================  ==========================  ================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import fill_blanks, fill_nulls, force_package_for_ios, not_blank
from strata.functions.dates import DayWindow
from strata.operators.relational import mirror_referrals
from strata.plans import dimensions
from strata.sources.documents import DocumentStore
from strata.sources.warehouse import Warehouse

RELATION = "recom_game_relation"

#: Raw fact columns shared by the revenue feeds, and their mart names.
SHARED_RENAMES = {
    "game": "game_id", "gamecode": "game_code", "pkgtype": "package_type",
    "fromapp": "from_app_id", "fromappcode": "from_app_code", "ostype": "os_type",
    "recomgame": "recom_game_id", "recomgamecode": "recom_game_code",
}

#: Business constants.
CASH_CURRENCY = 100
SILVER_CURRENCY = 3
DIRECT_PROP_PRODUCT = 6001
COUPON_USED = 12
GAME_LOG_SOURCE = "gamelog"
SILVER_OP_TYPES = (1, 3, 4, 5)
SILVER_OP_CLASS_ZERO = (4, 5)
CASH_REWARD_ROOT_TYPES = (400000000, 500000000)
CASH_REWARD_SCALE = 100
COMMON_PROPS_SCALE = 10000


# ---------------------------------------------------------------------------
# shared steps
# ---------------------------------------------------------------------------
def package_labels(enums: DataFrame) -> DataFrame:
    """``(package key, label)`` from the shared enum dictionary."""
    return (enums.where(F.col("enum_type") == F.lit("pkgtype"))
            .select(F.col("enum_key").alias("__pkg_key"),
                    F.col("enum_value").alias("package_type_name")))


def with_package_name(df: DataFrame, enums: DataFrame, package_col: str,
                      default: str | None = None) -> DataFrame:
    """Left lookup of the package label; unmatched rows keep ``default``."""
    labels = package_labels(enums)
    out = df.join(labels, df[package_col] == labels["__pkg_key"], "left").drop("__pkg_key")
    if default is not None:
        out = out.withColumn("package_type_name",
                             F.coalesce(F.col("package_type_name"), F.lit(default)))
    return out


def relation_by_id() -> Column:
    return F.when(F.col("recom_game_id").isNotNull(), F.lit(3)).otherwise(F.lit(1))


def relation_by_id_or_code() -> Column:
    referred = F.col("recom_game_id").isNotNull() | not_blank("recom_game_code")
    return F.when(referred, F.lit(3)).otherwise(F.lit(1))


def shared_columns() -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in SHARED_RENAMES.items()]


def roll_up(detail: DataFrame, amounts: list[str],
            drop: tuple[str, ...] = ("recom_game_id", "recom_game_code")) -> DataFrame:
    """Brief level: group by every column except the referrer and the
    amounts (``dt`` included), re-summing the amounts."""
    keys = [c for c in detail.columns if c not in drop and c not in amounts]
    agg = detail.groupBy(*keys).agg(*[F.sum(a).alias(a) for a in amounts])
    return agg.select(*[c for c in detail.columns if c not in drop])


# ---------------------------------------------------------------------------
# voucher spend
# ---------------------------------------------------------------------------
VOUCHER_COLUMNS = ["game_id", "game_code", "date", "package_type", "package_type_name",
                   "from_app_id", "from_app_code", "os_type", "recom_game_id",
                   "recom_game_code", RELATION, "giftcoupon_amount", "dt"]


def voucher_spend_detail(vouchers: DataFrame, enums: DataFrame,
                         window: DayWindow) -> DataFrame:
    """Vouchers issued per game, day, package, source app and referral."""
    src = vouchers.where(window.has_text("dt"))
    keys = ["game_id", "game_code", "date", "package_type", "from_app_id",
            "from_app_code", "os_type", "recom_game_id", "recom_game_code"]
    agg = (src.select(*shared_columns(), "date", "num", "dt")
           .groupBy(*keys)
           .agg(F.sum("num").alias("giftcoupon_amount"), F.max("dt").alias("dt"))
           .withColumn(RELATION, relation_by_id()))
    labelled = with_package_name(agg, enums, "package_type")
    return mirror_referrals(labelled.select(*VOUCHER_COLUMNS))


# ---------------------------------------------------------------------------
# props income (mall sales of props + direct prop payments)
# ---------------------------------------------------------------------------
PROPS_COLUMNS = ["game_id", "game_code", "date", "goods_id", "goods_name", "package_type",
                 "package_type_name", "from_app_id", "from_app_code", "os_type",
                 "recom_game_id", "recom_game_code", RELATION, "cash_amount",
                 "silver_amount", "dt"]
_PROPS_KEYS = ["game_id", "game_code", "date", "goods_id", "goods_name", "package_type",
               "from_app_id", "from_app_code", "os_type", "recom_game_id",
               "recom_game_code"]


def props_goods(goods: DataFrame) -> DataFrame:
    return (goods.where(F.col("goods_class") == F.lit(dimensions.PROPS_GOODS_CLASS))
            .select("goods_id", "goods_name"))


def props_income_sources(sales: DataFrame, payments: DataFrame, goods: DataFrame,
                         window: DayWindow) -> DataFrame:
    """Mall sales and direct payments of props, pre-summed per key and
    ``dt``; the rows the job stages before building the mart."""
    props = props_goods(goods)
    s = (sales.where(window.has_text("dt") & window.has_int("date")
                     & F.col("currencytype").isin(CASH_CURRENCY, SILVER_CURRENCY))
         .join(props, F.col("goodsid") == props["goods_id"], "inner")
         .select(*shared_columns(), "date", "goods_id", "goods_name",
                 F.when(F.col("currencytype") == CASH_CURRENCY, F.col("currencynum"))
                 .otherwise(F.lit(0).cast("long")).alias("cash_amount"),
                 F.when(F.col("currencytype") == SILVER_CURRENCY, F.col("currencynum"))
                 .otherwise(F.lit(0).cast("long")).alias("silver_amount")))
    p = (payments.where(window.month_partitions("dt") & window.has_int("paydate")
                        & (F.col("product") == DIRECT_PROP_PRODUCT)
                        & (F.col("prodver").isNull() | (F.col("prodver") == "")))
         .join(props, F.col("gamegoodsid") == props["goods_id"], "inner")
         .select(*shared_columns(), F.col("paydate").alias("date"), "goods_id",
                 "goods_name", F.col("price").alias("cash_amount"),
                 F.lit(0).cast("long").alias("silver_amount")))

    def presum(df: DataFrame) -> DataFrame:
        return (df.groupBy(*_PROPS_KEYS)
                .agg(F.sum("cash_amount").alias("cash_amount"),
                     F.sum("silver_amount").alias("silver_amount"))
                .withColumn("dt", F.col("date").cast("string")))

    return presum(s).unionByName(presum(p))


def props_income_from_sources(rows: DataFrame, enums: DataFrame) -> DataFrame:
    agg = (rows.groupBy(*_PROPS_KEYS)
           .agg(F.sum("cash_amount").alias("cash_amount"),
                F.sum("silver_amount").alias("silver_amount"))
           .withColumn("dt", F.col("date").cast("string"))
           .withColumn(RELATION, relation_by_id()))
    labelled = with_package_name(agg, enums, "package_type")
    return mirror_referrals(labelled.select(*PROPS_COLUMNS))


def props_income_detail(sales: DataFrame, payments: DataFrame, goods: DataFrame,
                        enums: DataFrame, window: DayWindow) -> DataFrame:
    """Prop income per game, day, goods and referral."""
    return props_income_from_sources(
        props_income_sources(sales, payments, goods, window), enums)


# ---------------------------------------------------------------------------
# silver flow
# ---------------------------------------------------------------------------
SILVER_COLUMNS = ["game_id", "game_code", "date", "op_id", "op_name", "package_type",
                  "package_type_name", "from_app_id", "from_app_code", "os_type",
                  "op_type_classified_name", "recom_game_id", "recom_game_code",
                  RELATION, "silver_amount", "dt"]


def silver_flow_detail(ledger: DataFrame, enums: DataFrame,
                       window: DayWindow) -> DataFrame:
    """Gross silver moved per game, operation, package and referral.  Keys
    may repeat: the package is forced to 400 on iOS after grouping, and
    NULL and '' both show as ''."""
    src = (ledger.where(window.has_text("dt")
                        & (F.col("log_source") == F.lit(GAME_LOG_SOURCE))
                        & F.col("op_type_id").isin(*SILVER_OP_TYPES))
           .withColumn("op_class", F.when(F.col("op_type_id").isin(*SILVER_OP_CLASS_ZERO),
                                          F.lit(0)).otherwise(F.lit(1)))
           .withColumn(RELATION, relation_by_id_or_code()))
    keys = ["game_id", "game_code", "date", "op_id", "op_name", "package_type_id",
            "from_app_id", "from_app_code", "os_type_id", "op_class", RELATION,
            "recom_game_id", "recom_game_code"]
    agg = src.groupBy(*keys).agg(F.sum(F.abs("silver_deposit")).alias("silver_amount"),
                                 F.max("dt").alias("dt"))
    mirrored = mirror_referrals(agg)
    shaped = (mirrored
              .withColumn("package_type",
                          force_package_for_ios("os_type_id", "package_type_id"))
              .withColumnRenamed("os_type_id", "os_type"))
    labelled = with_package_name(shaped, enums, "package_type")
    filled = fill_nulls(labelled, {"game_id": -1, "date": -1, "op_id": -1,
                                   "package_type": -1, "from_app_id": -1, "os_type": -1,
                                   "game_code": "", "op_name": "",
                                   "package_type_name": "", "from_app_code": ""})
    return filled.withColumn("op_type_classified_name",
                             F.col("op_class").cast("string")).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------------------
# reward spend: cash rewards and common props
# ---------------------------------------------------------------------------
REWARD_COLUMNS = ["game_id", "game_code", "date", "item_id", "item_name", "package_type",
                  "package_type_name", "from_app_id", "from_app_code", "os_type",
                  "recom_game_id", "recom_game_code", RELATION, "item_amount", "dt"]


def _reward_spend(rewards: DataFrame, items: DataFrame, enums: DataFrame,
                  window: DayWindow, scale: int) -> DataFrame:
    catalog = items.select("item_id", "item_name", "item_vale")
    src = (rewards.where(window.has_text("dt"))
           .join(catalog, F.col("item") == catalog["item_id"], "inner")
           .withColumn("package_type", force_package_for_ios("ostype", "pkgtype"))
           .withColumn("amount", (F.col("itemnum") * F.col("item_vale")
                                  * F.lit(scale)).cast("long")))
    agg = (src.groupBy(F.col("game").alias("game_id"), F.col("gamecode").alias("game_code"),
                       "date", F.col("item").alias("item_id"), "item_name", "package_type",
                       F.col("fromapp").alias("from_app_id"),
                       F.col("fromappcode").alias("from_app_code"),
                       F.col("ostype").alias("os_type"),
                       F.col("recomgame").alias("recom_game_id"),
                       F.col("recomgamecode").alias("recom_game_code"))
           .agg(F.sum("amount").alias("item_amount"), F.max("dt").alias("dt")))
    labelled = with_package_name(agg, enums, "package_type", default="")
    filled = fill_nulls(labelled, {"game_id": -1, "item_id": -1, "package_type": -1,
                                   "from_app_id": -1, "os_type": -1, "game_code": "",
                                   "item_name": "", "from_app_code": ""})
    return mirror_referrals(filled.withColumn(RELATION, relation_by_id())
                            .select(*REWARD_COLUMNS))


def cash_reward_items(hierarchy: DataFrame) -> DataFrame:
    """Items whose top-level type is physical goods or phone credit."""
    return hierarchy.where(F.col("item_type_id_level_1").isin(*CASH_REWARD_ROOT_TYPES))


def common_props_items(hierarchy: DataFrame) -> DataFrame:
    return hierarchy.where(F.col("is_common") == 1)


def cash_reward_spend_detail(rewards: DataFrame, hierarchy: DataFrame, enums: DataFrame,
                             window: DayWindow) -> DataFrame:
    """Cash value (cents) of physical-goods and phone-credit rewards."""
    return _reward_spend(rewards, cash_reward_items(hierarchy), enums, window,
                         CASH_REWARD_SCALE)


def common_props_spend_detail(rewards: DataFrame, hierarchy: DataFrame, enums: DataFrame,
                              window: DayWindow) -> DataFrame:
    """Silver value of common props granted as rewards."""
    return _reward_spend(rewards, common_props_items(hierarchy), enums, window,
                         COMMON_PROPS_SCALE)


# ---------------------------------------------------------------------------
# coupon spend
# ---------------------------------------------------------------------------
COUPON_COLUMNS = ["game_id", "game_code", "date", "package_type_id", "package_type_name",
                  "from_app_id", "from_app_code", "os_type", "recom_game_id",
                  "recom_game_code", RELATION, "dt", "amount"]


def coupon_spend_detail(coupons: DataFrame, enums: DataFrame,
                        window: DayWindow) -> DataFrame:
    """Coupon value used per game, day, package, source app and referral.
    Reads every month partition the window touches."""
    src = (coupons.where(window.month_partitions("dt") & window.has_int("date")
                         & (F.col("optypeid") == COUPON_USED))
           .select(*shared_columns(), "date", "value")
           .withColumn("package_type", force_package_for_ios("os_type", "package_type"))
           .withColumn(RELATION, relation_by_id_or_code()))
    keys = ["game_id", "game_code", "date", "package_type", "from_app_id",
            "from_app_code", "os_type", "recom_game_id", "recom_game_code", RELATION]
    agg = (src.groupBy(*keys).agg(F.sum("value").alias("amount"))
           .withColumn("dt", F.col("date").cast("string")))
    mirrored = mirror_referrals(agg)
    labelled = with_package_name(mirrored, enums, "package_type")
    filled = fill_nulls(labelled.withColumnRenamed("package_type", "package_type_id"),
                        {"game_id": -1, "date": -1, "package_type_id": -1,
                         "from_app_id": -1, "os_type": -1, "game_code": "",
                         "package_type_name": "", "from_app_code": ""})
    return filled.select(*COUPON_COLUMNS)


# ---------------------------------------------------------------------------
# serving projections
# ---------------------------------------------------------------------------
def _serving(df: DataFrame, mapping: list[tuple[str, str]], blanks: dict[str, object],
             nulls: dict[str, object]) -> DataFrame:
    out = fill_blanks(df, blanks) if blanks else df
    out = fill_nulls(out, nulls) if nulls else out
    return out.select(*[F.col(src).alias(dst) for dst, src in mapping])


PROPS_SERVING = [("gameId", "game_id"), ("gameCode", "game_code"), ("date", "date"),
                 ("propId", "goods_id"), ("propName", "goods_name"),
                 ("packageTypeId", "package_type"), ("packageTypeName", "package_type_name"),
                 ("fromAppId", "from_app_id"), ("fromAppCode", "from_app_code"),
                 ("osType", "os_type"), ("relateGameId", "recom_game_id"),
                 ("relateGameCode", "recom_game_code"), ("recommendRelation", RELATION),
                 ("money", "cash_amount"), ("silvers", "silver_amount"), ("dt", "dt")]


def props_income_serving(detail: DataFrame) -> DataFrame:
    """Detail rows under their serving names, with serving defaults."""
    return _serving(detail, PROPS_SERVING,
                    {"game_code": "", "goods_name": "", "package_type_name": "",
                     "from_app_code": " "},
                    {"goods_id": -1, "package_type": -1, "from_app_id": -1, "os_type": -1,
                     "cash_amount": 0, "silver_amount": 0})


def _generic_serving(amounts: dict[str, str], extra: list[tuple[str, str]] = (),
                     defaults: bool = False, missing_code: str | None = None):
    """Serving projection of a mart under its collection's names.

    The income and voucher collections fill missing fields with ``defaults``.
    The others publish values as they are, but for a NULL source-app code that
    becomes ``missing_code`` where one is given.
    """
    def project(df: DataFrame) -> DataFrame:
        base = [("gameId", "game_id"), ("gameCode", "game_code"), ("date", "date"),
                ("packageTypeId", "package_type_id" if "package_type_id" in df.columns
                 else "package_type"),
                ("fromAppId", "from_app_id"), ("fromAppCode", "from_app_code"),
                ("osType", "os_type"), ("recommendRelation", RELATION), ("dt", "dt")]
        if "recom_game_id" in df.columns:
            base += [("relateGameId", "recom_game_id"), ("relateGameCode", "recom_game_code")]
        base += [(dst, src) for dst, src in extra if src in df.columns]
        base += [(dst, src) for dst, src in amounts.items()]
        if not defaults:
            return _serving(df, base, {}, {} if missing_code is None
                            else {"from_app_code": missing_code})
        text = {c: "" for c in ("game_code", "package_type_name", "goods_name")
                if c in df.columns}
        if "from_app_code" in df.columns:
            text["from_app_code"] = " "
        ids = {c: -1 for c in ("package_type", "from_app_id", "os_type", "goods_id")
               if c in df.columns}
        ids.update({src: 0 for src in amounts.values()})
        return _serving(df, base, text, ids)
    return project


# ---------------------------------------------------------------------------
# specs, publishing and audit
# ---------------------------------------------------------------------------
@dataclass(frozen=True)
class MartSpec:
    name: str
    collection: str
    amounts: list[str]
    serving: Callable[[DataFrame], DataFrame]
    detail_serving: Callable[[DataFrame], DataFrame] | None = None


MARTS = {
    "props_income": MartSpec("props_income", "unique_prop_income",
                             ["cash_amount", "silver_amount"],
                             _generic_serving({"money": "cash_amount", "silvers": "silver_amount"},
                                              [("propId", "goods_id"), ("propName", "goods_name"),
                                               ("packageTypeName", "package_type_name")],
                                              defaults=True),
                             props_income_serving),
    "voucher_spend": MartSpec("voucher_spend", "voucher", ["giftcoupon_amount"],
                              _generic_serving({"count": "giftcoupon_amount"},
                                               [("packageTypeName", "package_type_name")],
                                               defaults=True)),
    "silver_flow": MartSpec("silver_flow", "silver", ["silver_amount"],
                            _generic_serving({"silvers": "silver_amount"},
                                             [("operateId", "op_id"),
                                              ("type", "op_type_classified_name"),
                                              ("operateName", "op_name")]),
                            _generic_serving({"silvers": "silver_amount"},
                                             [("operateId", "op_id"),
                                              ("type", "op_type_classified_name")])),
    "cash_reward_spend": MartSpec("cash_reward_spend", "rmb", ["item_amount"],
                                  _generic_serving({"value": "item_amount"},
                                                   [("itemId", "item_id"),
                                                    ("itemName", "item_name"),
                                                    ("packageTypeName", "package_type_name")],
                                                   missing_code="")),
    "common_props_spend": MartSpec("common_props_spend", "common_prop_cost", ["item_amount"],
                                   _generic_serving({"silvers": "item_amount"},
                                                    [("itemId", "item_id"),
                                                     ("itemName", "item_name"),
                                                     ("packageTypeName",
                                                      "package_type_name")],
                                                    missing_code="")),
    "coupon_spend": MartSpec("coupon_spend", "coupon", ["amount"],
                             _generic_serving({"value": "amount"})),
}


@dataclass
class MartOutput:
    detail: DataFrame
    brief: DataFrame


def publish_mart(spec: MartSpec, detail: DataFrame, window: DayWindow,
                 warehouse: Warehouse, store: DocumentStore | None = None) -> MartOutput:
    """Replace the window at both levels, in the warehouse and the store.

    The detail is loaded first; the brief is rolled up from the detail rows
    just stored for the window, so the detail plan runs once.
    """
    detail_table = f"{spec.name}_detail"
    brief_table = f"{spec.name}_brief"
    stored = warehouse.replace_partition_range(detail, detail_table, window)
    window_detail = stored.where(window.has_text("dt"))
    brief = roll_up(window_detail, spec.amounts)
    stored_brief = warehouse.replace_partition_range(brief, brief_table, window)
    if store is not None:
        detail_docs = (spec.detail_serving or spec.serving)(window_detail)
        store.replace_range(detail_docs, f"{spec.collection}.detail", window)
        store.replace_range(spec.serving(stored_brief.where(window.has_text("dt"))),
                            f"{spec.collection}.brief", window)
    return MartOutput(stored, stored_brief)


def build_detail(name: str, t, window: DayWindow,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """The detail level of mart ``name`` from the raw tables ``t``.

    With a warehouse, props income stages its pre-summed mall and payment
    rows in an intermediate day-partitioned table first.
    """
    enums = t.enum_dict
    if name == "props_income":
        goods = dimensions.goods_dimension(t.catalog_pages)
        rows = props_income_sources(t.mall_sales, t.pay_orders, goods, window)
        if warehouse is not None:
            rows = warehouse.stage(rows, "props_income_stage", ["dt"])
        return props_income_from_sources(rows, enums)
    if name == "voucher_spend":
        return voucher_spend_detail(t.voucher_issues, enums, window)
    if name == "silver_flow":
        return silver_flow_detail(t.silver_ledger, enums, window)
    if name in ("cash_reward_spend", "common_props_spend"):
        hierarchy = dimensions.item_hierarchy_from_pages(t.catalog_pages)
        fn = cash_reward_spend_detail if name == "cash_reward_spend" \
            else common_props_spend_detail
        return fn(t.reward_grants, hierarchy, enums, window)
    if name == "coupon_spend":
        return coupon_spend_detail(t.coupon_ops, enums, window)
    raise KeyError(name)


def run_mart(name: str, t, window: DayWindow, warehouse: Warehouse,
             store: DocumentStore | None = None) -> MartOutput:
    """Build and publish one mart for one window."""
    detail = build_detail(name, t, window, warehouse)
    return publish_mart(MARTS[name], detail, window, warehouse, store)


AUDIT_MEASURES = [
    ("props_income", "cash_amount"), ("props_income", "silver_amount"),
    ("silver_flow", "silver_amount"), ("cash_reward_spend", "item_amount"),
    ("common_props_spend", "item_amount"), ("coupon_spend", "amount"),
    ("voucher_spend", "giftcoupon_amount"),
]


def audit_rows(name: str, detail: DataFrame, brief: DataFrame,
               measures: list[str]) -> DataFrame:
    """Two checks per measure: mirrored money equals referred money, and
    the brief total equals the detail total.  Both levels are tagged and
    summed in one aggregation."""
    rel, lvl = F.col(RELATION), F.col("__level")
    tagged = (detail.select(F.lit("detail").alias("__level"), RELATION, *measures)
              .unionByName(brief.select(F.lit("brief").alias("__level"), RELATION,
                                        *measures)))

    def total(m: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("long")

    sums = []
    for m in measures:
        sums += [total(m, (lvl == "detail") & (rel == 2)).alias(f"r2_{m}"),
                 total(m, (lvl == "detail") & (rel == 3)).alias(f"r3_{m}"),
                 total(m, lvl == "detail").alias(f"all_{m}"),
                 total(m, lvl == "brief").alias(f"brief_{m}")]
    agg = tagged.agg(*sums)
    rows = []
    for m in measures:
        for check, left, right in (("mirror", f"r2_{m}", f"r3_{m}"),
                                   ("brief", f"brief_{m}", f"all_{m}")):
            rows.append(F.struct(F.lit(name).alias("mart"), F.lit(m).alias("measure"),
                                 F.lit(check).alias("check"),
                                 F.col(left).alias("left_value"),
                                 F.col(right).alias("right_value")))
    return (agg.select(F.inline(F.array(*rows)))
            .withColumn("holds", F.col("left_value") == F.col("right_value")))


def mart_consistency_audit(outputs: dict[str, MartOutput]) -> DataFrame:
    """The audit over published marts, 14 rows for the six marts."""
    frames = []
    for name in MARTS:
        measures = [m for mart, m in AUDIT_MEASURES if mart == name]
        out = outputs[name]
        frames.append(audit_rows(name, out.detail, out.brief, measures))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


#: The balance sheet's columns: which mart's amount each one adds up.
BALANCE_AMOUNTS = {
    "income_cash": ("props_income", "cash_amount"),
    "income_silver": ("props_income", "silver_amount"),
    "reward_cash": ("cash_reward_spend", "item_amount"),
    "reward_silver": ("common_props_spend", "item_amount"),
    "coupon_value": ("coupon_spend", "amount"),
    "vouchers": ("voucher_spend", "giftcoupon_amount"),
}
UNKNOWN_GAME = -1


def game_daily_balance(levels: dict[str, DataFrame], games: DataFrame) -> DataFrame:
    """Each game's daily prop income beside what it gave away, from the marts'
    rows (``levels``, by mart name).  Mirrored rows credit the referring game
    and are left out, so every event counts once, for the game played."""
    rows = None
    for mart in dict.fromkeys(m for m, _ in BALANCE_AMOUNTS.values()):
        amounts = [(F.col(measure) if source == mart else F.lit(0)).cast("long").alias(name)
                   for name, (source, measure) in BALANCE_AMOUNTS.items()]
        part = levels[mart].where(F.col(RELATION).isin(1, 3)).select(
            F.coalesce("game_id", F.lit(UNKNOWN_GAME)).alias("game_id"), "date", *amounts)
        rows = part if rows is None else rows.unionByName(part)
    sums = rows.groupBy("game_id", "date").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in BALANCE_AMOUNTS])
    names = games.groupBy("game_id").agg(F.max("game_name").alias("game_name"))
    return sums.join(names, "game_id", "left").select(
        "game_id", F.coalesce("game_name", F.lit("")).alias("game_name"), "date",
        *BALANCE_AMOUNTS)


# ---------------------------------------------------------------------------
# The marts stated in DuckDB SQL over the raw tables for the default window
# [20240401, 20240415), mirroring before grouping as the rules read; used by
# the tests as an independent statement of the results.
# ---------------------------------------------------------------------------
def _brief_sql(detail_sql: str, columns: list[str], amounts: list[str]) -> str:
    keys = [c for c in columns if c not in amounts and c not in ("recom_game_id",
                                                                  "recom_game_code")]
    out = [f"CAST(sum({c}) AS BIGINT) AS {c}" if c in amounts else c
           for c in columns if c not in ("recom_game_id", "recom_game_code")]
    return (f"SELECT {', '.join(out)} FROM ({detail_sql}) d "
            f"GROUP BY {', '.join(keys)}")


VOUCHER_SPEND_DETAIL_SQL = """
WITH g AS (
  SELECT game AS game_id, gamecode AS game_code, date, pkgtype AS package_type,
         fromapp AS from_app_id, fromappcode AS from_app_code, ostype AS os_type,
         recomgame AS recom_game_id, recomgamecode AS recom_game_code,
         CAST(sum(num) AS BIGINT) AS giftcoupon_amount, max(dt) AS dt
  FROM voucher_issues WHERE dt >= '20240401' AND dt < '20240415'
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
), l AS (
  SELECT g.*, e.enum_value AS package_type_name,
         CASE WHEN recom_game_id IS NOT NULL THEN 3 ELSE 1 END AS recom_game_relation
  FROM g LEFT JOIN enum_dict e ON e.enum_type = 'pkgtype' AND e.enum_key = g.package_type
)
SELECT game_id, game_code, date, package_type, package_type_name, from_app_id, from_app_code,
       os_type, recom_game_id, recom_game_code, recom_game_relation, giftcoupon_amount, dt
FROM l
UNION ALL
SELECT recom_game_id, recom_game_code, date, package_type, package_type_name, from_app_id,
       from_app_code, os_type, game_id, game_code, 2, giftcoupon_amount, dt
FROM l WHERE recom_game_relation = 3
"""

VOUCHER_SPEND_BRIEF_SQL = _brief_sql(VOUCHER_SPEND_DETAIL_SQL, VOUCHER_COLUMNS,
                                     ["giftcoupon_amount"])

SILVER_FLOW_DETAIL_SQL = """
WITH s AS (
  SELECT *, CASE WHEN op_type_id IN (4, 5) THEN 0 ELSE 1 END AS c,
         CASE WHEN recom_game_id IS NOT NULL
                OR (recom_game_code IS NOT NULL AND recom_game_code <> '') THEN 3 ELSE 1 END AS rel
  FROM silver_ledger
  WHERE dt >= '20240401' AND dt < '20240415' AND log_source = 'gamelog'
    AND op_type_id IN (1, 3, 4, 5)
), m AS (
  SELECT game_id, game_code, date, op_id, op_name, package_type_id, from_app_id,
         from_app_code, os_type_id, c, rel, recom_game_id, recom_game_code, silver_deposit, dt
  FROM s
  UNION ALL
  SELECT recom_game_id, recom_game_code, date, op_id, op_name, package_type_id, from_app_id,
         from_app_code, os_type_id, c, 2, game_id, game_code, silver_deposit, dt
  FROM s WHERE rel = 3
), g AS (
  SELECT game_id, game_code, date, op_id, op_name, package_type_id, from_app_id,
         from_app_code, os_type_id, c, rel, recom_game_id, recom_game_code,
         CAST(sum(abs(silver_deposit)) AS BIGINT) AS silver_amount, max(dt) AS dt
  FROM m GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13
), p AS (
  SELECT g.*, CASE WHEN os_type_id = 3 THEN 400 ELSE package_type_id END AS package_type FROM g
)
SELECT coalesce(p.game_id, -1) AS game_id, coalesce(p.game_code, '') AS game_code,
       coalesce(p.date, -1) AS date, coalesce(p.op_id, -1) AS op_id,
       coalesce(p.op_name, '') AS op_name, coalesce(p.package_type, -1) AS package_type,
       coalesce(e.enum_value, '') AS package_type_name,
       coalesce(p.from_app_id, -1) AS from_app_id, coalesce(p.from_app_code, '') AS from_app_code,
       coalesce(p.os_type_id, -1) AS os_type, CAST(p.c AS VARCHAR) AS op_type_classified_name,
       p.recom_game_id, p.recom_game_code, p.rel AS recom_game_relation, p.silver_amount, p.dt
FROM p LEFT JOIN enum_dict e ON e.enum_type = 'pkgtype' AND e.enum_key = p.package_type
"""

SILVER_FLOW_BRIEF_SQL = _brief_sql(SILVER_FLOW_DETAIL_SQL, SILVER_COLUMNS, ["silver_amount"])

COUPON_SPEND_DETAIL_SQL = """
WITH s AS (
  SELECT game AS game_id, gamecode AS game_code, date,
         CASE WHEN ostype = 3 THEN 400 ELSE pkgtype END AS package_type,
         fromapp AS from_app_id, fromappcode AS from_app_code, ostype AS os_type,
         recomgame AS recom_game_id, recomgamecode AS recom_game_code, value,
         CASE WHEN recomgame IS NOT NULL
                OR (recomgamecode IS NOT NULL AND recomgamecode <> '') THEN 3 ELSE 1 END AS rel
  FROM coupon_ops
  WHERE dt = '202404' AND date >= 20240401 AND date < 20240415 AND optypeid = 12
), m AS (
  SELECT game_id, game_code, date, package_type, from_app_id, from_app_code, os_type,
         recom_game_id, recom_game_code, rel, value FROM s
  UNION ALL
  SELECT recom_game_id, recom_game_code, date, package_type, from_app_id, from_app_code,
         os_type, game_id, game_code, 2, value FROM s WHERE rel = 3
), g AS (
  SELECT game_id, game_code, date, package_type, from_app_id, from_app_code, os_type,
         recom_game_id, recom_game_code, rel, CAST(sum(value) AS BIGINT) AS amount
  FROM m GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
)
SELECT coalesce(g.game_id, -1) AS game_id, coalesce(g.game_code, '') AS game_code,
       coalesce(g.date, -1) AS date, coalesce(g.package_type, -1) AS package_type_id,
       coalesce(e.enum_value, '') AS package_type_name,
       coalesce(g.from_app_id, -1) AS from_app_id, coalesce(g.from_app_code, '') AS from_app_code,
       coalesce(g.os_type, -1) AS os_type, g.recom_game_id, g.recom_game_code,
       g.rel AS recom_game_relation, CAST(g.date AS VARCHAR) AS dt, g.amount
FROM g LEFT JOIN enum_dict e ON e.enum_type = 'pkgtype' AND e.enum_key = g.package_type
"""

COUPON_SPEND_BRIEF_SQL = _brief_sql(COUPON_SPEND_DETAIL_SQL, COUPON_COLUMNS, ["amount"])

PROPS_INCOME_DETAIL_SQL = f"""
WITH goods AS ({dimensions.GOODS_DIMENSION_SQL}),
props AS (SELECT goods_id, goods_name FROM goods WHERE goods_class = 2),
r AS (
  SELECT game, gamecode, date, goods_id, goods_name, pkgtype, fromapp, fromappcode, ostype,
         recomgame, recomgamecode,
         CASE WHEN currencytype = 100 THEN currencynum ELSE 0 END AS cash,
         CASE WHEN currencytype = 3 THEN currencynum ELSE 0 END AS silver
  FROM mall_sales JOIN props ON goodsid = goods_id
  WHERE dt >= '20240401' AND dt < '20240415' AND date >= 20240401 AND date < 20240415
    AND currencytype IN (100, 3)
  UNION ALL
  SELECT game, gamecode, paydate, goods_id, goods_name, pkgtype, fromapp, fromappcode, ostype,
         recomgame, recomgamecode, price, 0
  FROM pay_orders JOIN props ON gamegoodsid = goods_id
  WHERE dt = '202404' AND paydate >= 20240401 AND paydate < 20240415 AND product = 6001
    AND (prodver IS NULL OR prodver = '')
), g AS (
  SELECT game AS game_id, gamecode AS game_code, date, goods_id, goods_name,
         pkgtype AS package_type, fromapp AS from_app_id, fromappcode AS from_app_code,
         ostype AS os_type, recomgame AS recom_game_id, recomgamecode AS recom_game_code,
         CAST(sum(cash) AS BIGINT) AS cash_amount, CAST(sum(silver) AS BIGINT) AS silver_amount
  FROM r GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
), l AS (
  SELECT g.*, e.enum_value AS package_type_name,
         CASE WHEN recom_game_id IS NOT NULL THEN 3 ELSE 1 END AS recom_game_relation
  FROM g LEFT JOIN enum_dict e ON e.enum_type = 'pkgtype' AND e.enum_key = g.package_type
)
SELECT game_id, game_code, date, goods_id, goods_name, package_type, package_type_name,
       from_app_id, from_app_code, os_type, recom_game_id, recom_game_code, recom_game_relation,
       cash_amount, silver_amount, CAST(date AS VARCHAR) AS dt FROM l
UNION ALL
SELECT recom_game_id, recom_game_code, date, goods_id, goods_name, package_type,
       package_type_name, from_app_id, from_app_code, os_type, game_id, game_code, 2,
       cash_amount, silver_amount, CAST(date AS VARCHAR) FROM l WHERE recom_game_relation = 3
"""

PROPS_INCOME_BRIEF_SQL = _brief_sql(PROPS_INCOME_DETAIL_SQL, PROPS_COLUMNS,
                                    ["cash_amount", "silver_amount"])

PROPS_INCOME_SERVING_SQL = f"""
SELECT game_id AS gameId, CASE WHEN game_code IS NULL OR game_code = '' THEN '' ELSE game_code END AS gameCode,
       date, coalesce(goods_id, -1) AS propId,
       CASE WHEN goods_name IS NULL OR goods_name = '' THEN '' ELSE goods_name END AS propName,
       coalesce(package_type, -1) AS packageTypeId,
       CASE WHEN package_type_name IS NULL OR package_type_name = '' THEN ''
            ELSE package_type_name END AS packageTypeName,
       coalesce(from_app_id, -1) AS fromAppId,
       CASE WHEN from_app_code IS NULL OR from_app_code = '' THEN ' ' ELSE from_app_code END AS fromAppCode,
       coalesce(os_type, -1) AS osType, recom_game_id AS relateGameId,
       recom_game_code AS relateGameCode, recom_game_relation AS recommendRelation,
       coalesce(cash_amount, 0) AS money, coalesce(silver_amount, 0) AS silvers, dt
FROM ({PROPS_INCOME_DETAIL_SQL}) d
"""


def _reward_sql(item_filter: str, scale: int) -> str:
    return f"""
WITH h AS ({dimensions.ITEM_HIERARCHY_SQL}),
i AS (SELECT item_id, item_name, item_vale FROM h WHERE {item_filter}),
r AS (
  SELECT game, gamecode, date, item, item_name, pkgtype, fromapp, fromappcode, ostype,
         recomgame, recomgamecode, dt,
         CASE WHEN ostype = 3 THEN 400 ELSE pkgtype END AS package_type,
         CAST(trunc(CAST(itemnum AS DECIMAL(38, 2)) * item_vale * {scale}) AS BIGINT) AS amount
  FROM reward_grants JOIN i ON item = item_id
  WHERE dt >= '20240401' AND dt < '20240415'
), g AS (
  SELECT game, gamecode, date, item, item_name, package_type, fromapp, fromappcode, ostype,
         recomgame, recomgamecode, CAST(sum(amount) AS BIGINT) AS item_amount, max(dt) AS dt
  FROM r GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
), f AS (
  SELECT coalesce(game, -1) AS game_id, coalesce(gamecode, '') AS game_code, date,
         coalesce(item, -1) AS item_id, coalesce(item_name, '') AS item_name,
         coalesce(package_type, -1) AS package_type, coalesce(e.enum_value, '') AS package_type_name,
         coalesce(fromapp, -1) AS from_app_id, coalesce(fromappcode, '') AS from_app_code,
         coalesce(ostype, -1) AS os_type, recomgame AS recom_game_id,
         recomgamecode AS recom_game_code,
         CASE WHEN recomgame IS NOT NULL THEN 3 ELSE 1 END AS recom_game_relation,
         item_amount, dt
  FROM g LEFT JOIN enum_dict e ON e.enum_type = 'pkgtype' AND e.enum_key = g.package_type
)
SELECT * FROM f
UNION ALL
SELECT recom_game_id, recom_game_code, date, item_id, item_name, package_type,
       package_type_name, from_app_id, from_app_code, os_type, game_id, game_code, 2,
       item_amount, dt FROM f WHERE recom_game_relation = 3
"""


CASH_REWARD_SPEND_DETAIL_SQL = _reward_sql(
    "item_type_id_level_1 IN (400000000, 500000000)", CASH_REWARD_SCALE)
CASH_REWARD_SPEND_BRIEF_SQL = _brief_sql(CASH_REWARD_SPEND_DETAIL_SQL, REWARD_COLUMNS,
                                         ["item_amount"])
COMMON_PROPS_SPEND_DETAIL_SQL = _reward_sql("is_common = 1", COMMON_PROPS_SCALE)
COMMON_PROPS_SPEND_BRIEF_SQL = _brief_sql(COMMON_PROPS_SPEND_DETAIL_SQL, REWARD_COLUMNS,
                                          ["item_amount"])

VOUCHER_SPEND_SERVING_SQL = f"""
SELECT game_id AS gameId, CASE WHEN game_code IS NULL OR game_code = '' THEN '' ELSE game_code END AS gameCode,
       date, coalesce(package_type, -1) AS packageTypeId, coalesce(from_app_id, -1) AS fromAppId,
       CASE WHEN from_app_code IS NULL OR from_app_code = '' THEN ' ' ELSE from_app_code END AS fromAppCode,
       coalesce(os_type, -1) AS osType, recom_game_relation AS recommendRelation, dt,
       recom_game_id AS relateGameId, recom_game_code AS relateGameCode,
       CASE WHEN package_type_name IS NULL OR package_type_name = '' THEN ''
            ELSE package_type_name END AS packageTypeName,
       coalesce(giftcoupon_amount, 0) AS count
FROM ({VOUCHER_SPEND_DETAIL_SQL}) d
"""

_AUDIT_SOURCES = {
    "props_income": (PROPS_INCOME_DETAIL_SQL, PROPS_INCOME_BRIEF_SQL),
    "silver_flow": (SILVER_FLOW_DETAIL_SQL, SILVER_FLOW_BRIEF_SQL),
    "cash_reward_spend": (CASH_REWARD_SPEND_DETAIL_SQL, CASH_REWARD_SPEND_BRIEF_SQL),
    "common_props_spend": (COMMON_PROPS_SPEND_DETAIL_SQL, COMMON_PROPS_SPEND_BRIEF_SQL),
    "coupon_spend": (COUPON_SPEND_DETAIL_SQL, COUPON_SPEND_BRIEF_SQL),
    "voucher_spend": (VOUCHER_SPEND_DETAIL_SQL, VOUCHER_SPEND_BRIEF_SQL),
}


def _audit_sql(mart: str, measure: str) -> str:
    detail, brief = _AUDIT_SOURCES[mart]
    d = f"({detail})"
    return f"""
SELECT '{mart}' AS mart, '{measure}' AS measure, 'mirror' AS "check",
       CAST(coalesce((SELECT sum({measure}) FROM {d} x WHERE recom_game_relation = 2), 0) AS BIGINT) AS left_value,
       CAST(coalesce((SELECT sum({measure}) FROM {d} x WHERE recom_game_relation = 3), 0) AS BIGINT) AS right_value
UNION ALL
SELECT '{mart}', '{measure}', 'brief',
       CAST(coalesce((SELECT sum({measure}) FROM ({brief}) y), 0) AS BIGINT),
       CAST(coalesce((SELECT sum({measure}) FROM {d} x), 0) AS BIGINT)"""


MART_CONSISTENCY_AUDIT_SQL = (
    "SELECT *, left_value = right_value AS holds FROM ("
    + " UNION ALL ".join(f"({_audit_sql(m, x)})" for m, x in AUDIT_MEASURES) + ") a")


def _serving_sql(detail_sql: str, package: str, extra: str, amount: str,
                 code: str = "from_app_code") -> str:
    return f"""
SELECT game_id AS gameId, game_code AS gameCode, date, {package} AS packageTypeId,
       from_app_id AS fromAppId, {code} AS fromAppCode, os_type AS osType,
       recom_game_relation AS recommendRelation, dt,
       recom_game_id AS relateGameId, recom_game_code AS relateGameCode{extra}, {amount}
FROM ({detail_sql}) d
"""


SILVER_FLOW_SERVING_SQL = _serving_sql(
    SILVER_FLOW_DETAIL_SQL, "package_type",
    ", op_id AS operateId, op_type_classified_name AS type", "silver_amount AS silvers")
COUPON_SPEND_SERVING_SQL = _serving_sql(
    COUPON_SPEND_DETAIL_SQL, "package_type_id", "", "amount AS value")
_ITEM_SERVING = (", item_id AS itemId, item_name AS itemName, "
                 "package_type_name AS packageTypeName")
CASH_REWARD_SPEND_SERVING_SQL = _serving_sql(
    CASH_REWARD_SPEND_DETAIL_SQL, "package_type", _ITEM_SERVING,
    "item_amount AS value", "coalesce(from_app_code, '')")
COMMON_PROPS_SPEND_SERVING_SQL = _serving_sql(
    COMMON_PROPS_SPEND_DETAIL_SQL, "package_type", _ITEM_SERVING,
    "item_amount AS silvers", "coalesce(from_app_code, '')")


def _balance_sql() -> str:
    """Each amount from its mart's brief level, as one long list to be pivoted."""
    parts = " UNION ALL ".join(
        f"SELECT coalesce(game_id, -1) AS game_id, \"date\", '{name}' AS what, {measure} AS v "
        f"FROM ({_AUDIT_SOURCES[mart][1]}) b WHERE recom_game_relation IN (1, 3)"
        for name, (mart, measure) in BALANCE_AMOUNTS.items())
    sums = ", ".join(f"CAST(coalesce(sum(v) FILTER (what = '{name}'), 0) AS BIGINT) AS {name}"
                     for name in BALANCE_AMOUNTS)
    return (f"SELECT game_id, coalesce((SELECT max(game_name) FROM game_catalog g "
            f"WHERE g.game_id = p.game_id), '') AS game_name, \"date\", {sums} "
            f"FROM ({parts}) p GROUP BY game_id, \"date\"")


GAME_DAILY_BALANCE_SQL = _balance_sql()
