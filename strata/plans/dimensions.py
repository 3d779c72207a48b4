"""Dimension tables built from the catalog API's raw page responses.

Each page body is JSON.  Spark parses every page in parallel with
``from_json`` and unnests the element arrays with ``inline``; an id fetched
on several pages keeps the element from the latest fetch.  Failed fetches
(``Data`` NULL) contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.warehouse import Warehouse

GOODS_PAGE = ("Code int, Data struct<TotalPages: int, PageData: array<struct<"
              "GoodsId: int, GoodsDisplayName: string, GoodsType: int, "
              "GoodsClass: int, GoodsStatus: int>>>")

ITEMS_PAGE = ("Code int, Data struct<PageInfo: struct<TotalCount: int>, "
              "ItemPageList: array<struct<ItemID: int, ItemName: string, "
              "ItemCode: string, ItemTypeID: int, ExpiryDays: int, "
              "ExpiryTimeStamp: bigint, ItemValue: decimal(18,2), "
              "PlatformID: int, IsStop: boolean, AppID: int, IsCommon: boolean>>>")

ITEM_TYPES_PAGE = ("Code int, Data array<struct<ItemTypeID: int, TypeName: string, "
                   "TypeLevel: int, ParentTypeID: int>>")

#: Goods class of props.
PROPS_GOODS_CLASS = 2


def _elements(pages: DataFrame, endpoint: str, schema: str,
              path: str) -> DataFrame:
    """One row per array element of every page of ``endpoint``, with the
    page's fetch time."""
    parsed = (pages.where(F.col("endpoint") == F.lit(endpoint))
              .select("fetched_at", "page_no",
                      F.from_json("body", schema).alias("j")))
    return parsed.select("fetched_at", "page_no",
                         F.inline(F.col(f"j.{path}")))


def _latest_per_id(rows: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Keep, per id, the element from the most recent fetch."""
    latest = rows.groupBy(id_col).agg(F.max(F.struct(
        F.col("fetched_at"), F.col("page_no"),
        *[F.col(c) for c in cols if c != id_col])).alias("e"))
    return latest.select(*[F.col(id_col) if c == id_col else F.col(f"e.{c}").alias(c)
                           for c in cols])


def goods_dimension(pages: DataFrame) -> DataFrame:
    """goods_id, goods_name, goods_type, goods_class, goods_status."""
    rows = _elements(pages, "goods", GOODS_PAGE, "Data.PageData").select(
        "fetched_at", "page_no",
        F.col("GoodsId").alias("goods_id"),
        F.col("GoodsDisplayName").alias("goods_name"),
        F.col("GoodsType").alias("goods_type"),
        F.col("GoodsClass").alias("goods_class"),
        F.col("GoodsStatus").alias("goods_status"))
    return _latest_per_id(rows.where(F.col("goods_id").isNotNull()), "goods_id",
                          ["goods_id", "goods_name", "goods_type",
                           "goods_class", "goods_status"])


ITEM_COLUMNS = ["item_id", "item_name", "item_code", "item_type_id",
                "expiry_days", "expiry_timestamp", "item_vale", "platform_id",
                "is_stop", "app_id", "is_common"]


def items_dimension(pages: DataFrame) -> DataFrame:
    """The items dictionary; the API's boolean flags become 1 or 0."""
    rows = _elements(pages, "items", ITEMS_PAGE, "Data.ItemPageList").select(
        "fetched_at", "page_no",
        F.col("ItemID").alias("item_id"),
        F.col("ItemName").alias("item_name"),
        F.col("ItemCode").alias("item_code"),
        F.col("ItemTypeID").alias("item_type_id"),
        F.col("ExpiryDays").alias("expiry_days"),
        F.col("ExpiryTimeStamp").alias("expiry_timestamp"),
        F.col("ItemValue").alias("item_vale"),
        F.col("PlatformID").alias("platform_id"),
        F.when(F.col("IsStop"), 1).otherwise(0).alias("is_stop"),
        F.col("AppID").alias("app_id"),
        F.when(F.col("IsCommon"), 1).otherwise(0).alias("is_common"))
    return _latest_per_id(rows.where(F.col("item_id").isNotNull()), "item_id",
                          ITEM_COLUMNS)


TYPE_COLUMNS = ["item_type_id", "item_type_name", "item_type_level", "parent_type_id"]


def item_types_dimension(pages: DataFrame) -> DataFrame:
    """The three-level item type dictionary; roots have parent 0."""
    rows = _elements(pages, "item_types", ITEM_TYPES_PAGE, "Data").select(
        "fetched_at", "page_no",
        F.col("ItemTypeID").alias("item_type_id"),
        F.col("TypeName").alias("item_type_name"),
        F.col("TypeLevel").alias("item_type_level"),
        F.col("ParentTypeID").alias("parent_type_id"))
    return _latest_per_id(rows.where(F.col("item_type_id").isNotNull()),
                          "item_type_id", TYPE_COLUMNS)


def type_paths(types: DataFrame) -> DataFrame:
    """Per type id, its ancestors at levels 3, 2 and 1.

    A level-3 type is its own level 3; its parent is level 2 when that
    parent sits at level 2, and so on up.  Only dictionary rows are joined
    here, so the fact side later needs a single lookup join.
    """
    t = types.alias("t")
    p = types.alias("p")
    g = types.alias("g")
    j = (t.join(p, F.col("t.parent_type_id") == F.col("p.item_type_id"), "left")
         .join(g, F.col("p.parent_type_id") == F.col("g.item_type_id"), "left"))
    lvl, plvl, glvl = (F.col("t.item_type_level"), F.col("p.item_type_level"),
                       F.col("g.item_type_level"))
    is3 = lvl == 3
    l2_from_t = lvl == 2
    l2_from_p = is3 & (plvl == 2)
    l1_from_t = lvl == 1
    l1_from_p = l2_from_t & (plvl == 1)
    l1_from_g = l2_from_p & (glvl == 1)
    return j.select(
        F.col("t.item_type_id").alias("path_type_id"),
        F.when(is3, F.col("t.item_type_id")).alias("item_type_id_level_3"),
        F.when(is3, F.col("t.item_type_name")).alias("item_type_name_level_3"),
        F.when(l2_from_t, F.col("t.item_type_id"))
        .when(l2_from_p, F.col("p.item_type_id")).alias("item_type_id_level_2"),
        F.when(l2_from_t, F.col("t.item_type_name"))
        .when(l2_from_p, F.col("p.item_type_name")).alias("item_type_name_level_2"),
        F.when(l1_from_t, F.col("t.item_type_id"))
        .when(l1_from_p, F.col("p.item_type_id"))
        .when(l1_from_g, F.col("g.item_type_id")).alias("item_type_id_level_1"),
        F.when(l1_from_t, F.col("t.item_type_name"))
        .when(l1_from_p, F.col("p.item_type_name"))
        .when(l1_from_g, F.col("g.item_type_name")).alias("item_type_name_level_1"),
    )


HIERARCHY_COLUMNS = ITEM_COLUMNS + [
    "item_type_id_level_3", "item_type_name_level_3",
    "item_type_id_level_2", "item_type_name_level_2",
    "item_type_id_level_1", "item_type_name_level_1"]


def item_hierarchy(items: DataFrame, types: DataFrame) -> DataFrame:
    """Items with their type resolved at levels 3, 2 and 1; an item typed
    at level 2 has NULL level 3, an unknown type leaves all six NULL."""
    paths = type_paths(types)
    j = items.join(paths, items["item_type_id"] == paths["path_type_id"], "left")
    return j.select(*HIERARCHY_COLUMNS)


def item_hierarchy_from_pages(pages: DataFrame) -> DataFrame:
    return item_hierarchy(items_dimension(pages), item_types_dimension(pages))


def item_export_records(hierarchy: DataFrame) -> DataFrame:
    """Nested export form of the hierarchy: flags as booleans, the type path
    as an array (level 1 first, NULLs left out) and item attributes as a map
    without NULL entries."""
    def flag(c):
        return F.when(F.col(c) == 1, True).when(F.col(c) == 0, False)

    path = F.filter(F.array(F.col("item_type_name_level_1"),
                            F.col("item_type_name_level_2"),
                            F.col("item_type_name_level_3")),
                    lambda x: x.isNotNull())
    attrs = F.map_filter(
        F.create_map(F.lit("code"), F.col("item_code"),
                     F.lit("platform"), F.col("platform_id").cast("string")),
        lambda k, v: v.isNotNull())
    return hierarchy.select(
        "item_id", "item_name",
        flag("is_stop").alias("is_stop"), flag("is_common").alias("is_common"),
        path.alias("type_path"), attrs.alias("attrs"))


ITEM_EXPORT_SCHEMA = ("item_id int, item_name string, is_stop boolean, "
                      "is_common boolean, type_path array<string>, "
                      "attrs map<string,string>")


def export_items_json(hierarchy: DataFrame, path: str) -> DataFrame:
    """Write the nested item records as JSON lines to ``path`` and read them
    back with the declared schema."""
    item_export_records(hierarchy).write.mode("errorifexists").json(path)
    spark = hierarchy.sparkSession
    return spark.read.schema(ITEM_EXPORT_SCHEMA).json(path)


def publish_dimensions(pages: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the goods, items, item type and hierarchy tables."""
    goods = warehouse.overwrite(goods_dimension(pages), "goods_dimension")
    items = warehouse.overwrite(items_dimension(pages), "items_dimension")
    types = warehouse.overwrite(item_types_dimension(pages), "item_types_dimension")
    hierarchy = warehouse.overwrite(item_hierarchy(items, types), "item_hierarchy")
    return {"goods": goods, "items": items, "types": types, "hierarchy": hierarchy}


# ---------------------------------------------------------------------------
# runnable jobs over a folder of raw tables
# ---------------------------------------------------------------------------
def _published(spark, base_dir: str) -> dict[str, DataFrame]:
    from strata.sources.tables import Tables
    return publish_dimensions(Tables(spark, base_dir).catalog_pages, Warehouse(spark))


def goods_dimension_job(spark, base_dir: str) -> DataFrame:
    return _published(spark, base_dir)["goods"]


def items_dimension_job(spark, base_dir: str) -> DataFrame:
    return _published(spark, base_dir)["items"]


def item_types_dimension_job(spark, base_dir: str) -> DataFrame:
    return _published(spark, base_dir)["types"]


def item_hierarchy_job(spark, base_dir: str) -> DataFrame:
    return _published(spark, base_dir)["hierarchy"]


def export_items_json_job(spark, base_dir: str) -> DataFrame:
    from strata.session import fresh_folder
    hierarchy = _published(spark, base_dir)["hierarchy"]
    return export_items_json(hierarchy, fresh_folder(spark, "items-json"))


# ---------------------------------------------------------------------------
# The same dimensions stated in DuckDB SQL over the raw ``catalog_pages``
# table, used by the tests as an independent statement of the result.
# ---------------------------------------------------------------------------
GOODS_DIMENSION_SQL = """
WITH e AS (
  SELECT fetched_at, page_no, unnest(from_json(json_extract(body, '$.Data.PageData'),
    '[{"GoodsId":"INTEGER","GoodsDisplayName":"VARCHAR","GoodsType":"INTEGER",
       "GoodsClass":"INTEGER","GoodsStatus":"INTEGER"}]')) AS g
  FROM catalog_pages WHERE endpoint = 'goods'
)
SELECT g.GoodsId AS goods_id, g.GoodsDisplayName AS goods_name, g.GoodsType AS goods_type,
       g.GoodsClass AS goods_class, g.GoodsStatus AS goods_status
FROM e WHERE g.GoodsId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.GoodsId ORDER BY fetched_at DESC, page_no DESC) = 1
"""

ITEMS_DIMENSION_SQL = """
WITH e AS (
  SELECT fetched_at, page_no, unnest(from_json(json_extract(body, '$.Data.ItemPageList'),
    '[{"ItemID":"INTEGER","ItemName":"VARCHAR","ItemCode":"VARCHAR","ItemTypeID":"INTEGER",
       "ExpiryDays":"INTEGER","ExpiryTimeStamp":"BIGINT","ItemValue":"DECIMAL(18,2)",
       "PlatformID":"INTEGER","IsStop":"BOOLEAN","AppID":"INTEGER","IsCommon":"BOOLEAN"}]')) AS i
  FROM catalog_pages WHERE endpoint = 'items'
)
SELECT i.ItemID AS item_id, i.ItemName AS item_name, i.ItemCode AS item_code,
       i.ItemTypeID AS item_type_id, i.ExpiryDays AS expiry_days,
       i.ExpiryTimeStamp AS expiry_timestamp, i.ItemValue AS item_vale,
       i.PlatformID AS platform_id, CASE WHEN i.IsStop THEN 1 ELSE 0 END AS is_stop,
       i.AppID AS app_id, CASE WHEN i.IsCommon THEN 1 ELSE 0 END AS is_common
FROM e WHERE i.ItemID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.ItemID ORDER BY fetched_at DESC, page_no DESC) = 1
"""

ITEM_TYPES_DIMENSION_SQL = """
WITH e AS (
  SELECT fetched_at, page_no, unnest(from_json(json_extract(body, '$.Data'),
    '[{"ItemTypeID":"INTEGER","TypeName":"VARCHAR","TypeLevel":"INTEGER",
       "ParentTypeID":"INTEGER"}]')) AS t
  FROM catalog_pages WHERE endpoint = 'item_types'
)
SELECT t.ItemTypeID AS item_type_id, t.TypeName AS item_type_name,
       t.TypeLevel AS item_type_level, t.ParentTypeID AS parent_type_id
FROM e WHERE t.ItemTypeID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.ItemTypeID ORDER BY fetched_at DESC, page_no DESC) = 1
"""

#: Every type walks up to its root; an item takes the stations of its type's walk.
ITEM_HIERARCHY_SQL = f"""
WITH RECURSIVE kinds AS ({ITEM_TYPES_DIMENSION_SQL}),
walk(start, level, id, name, above) AS (
  SELECT item_type_id, item_type_level, item_type_id, item_type_name, parent_type_id FROM kinds
  UNION
  SELECT w.start, k.item_type_level, k.item_type_id, k.item_type_name, k.parent_type_id
  FROM walk w JOIN kinds k ON k.item_type_id = w.above AND k.item_type_level = w.level - 1
),
paths AS (PIVOT walk ON level IN (3, 2, 1) USING max(id) AS id, max(name) AS name GROUP BY start)
SELECT i.*, p."3_id" AS item_type_id_level_3, p."3_name" AS item_type_name_level_3,
       p."2_id" AS item_type_id_level_2, p."2_name" AS item_type_name_level_2,
       p."1_id" AS item_type_id_level_1, p."1_name" AS item_type_name_level_1
FROM ({ITEMS_DIMENSION_SQL}) i LEFT JOIN paths p ON p.start = i.item_type_id
"""

EXPORT_ITEMS_JSON_SQL = f"""
SELECT item_id, item_name,
       CASE is_stop WHEN 1 THEN true WHEN 0 THEN false END AS is_stop,
       CASE is_common WHEN 1 THEN true WHEN 0 THEN false END AS is_common,
       list_filter([item_type_name_level_1, item_type_name_level_2, item_type_name_level_3],
                   lambda x: x IS NOT NULL) AS type_path,
       map_from_entries(list_filter(
         [{{'k': 'code', 'v': item_code}}, {{'k': 'platform', 'v': CAST(platform_id AS VARCHAR)}}],
         lambda e: e.v IS NOT NULL)) AS attrs
FROM ({ITEM_HIERARCHY_SQL}) h
"""
