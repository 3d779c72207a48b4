"""Retail analytics over orders, order lines, parts and customers:
monthly sign-up and sales reports, segment shares, top regions, order-line
consolidation, basket pricing, member pricing and enrolment, and the daily
basket log files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.relational import first_by, number_within
from strata.session import fresh_folder
from strata.sources import files
from strata.sources.tables import Tables


def report_month(as_of: _dt.date, lag_days: int = 3) -> tuple[_dt.date, _dt.date]:
    """``[first day, first day of next month)`` of the month holding
    ``as_of`` minus ``lag_days``."""
    d = as_of - _dt.timedelta(days=lag_days)
    first = d.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return first, nxt


def _in_month(col: str, month: tuple[_dt.date, _dt.date]):
    start = _dt.datetime.combine(month[0], _dt.time())
    end = _dt.datetime.combine(month[1], _dt.time())
    return ((F.col(col) >= F.lit(start).cast("timestamp_ntz"))
            & (F.col(col) < F.lit(end).cast("timestamp_ntz")))


def new_users_report(events: DataFrame, as_of: _dt.date) -> DataFrame:
    """Sign-ups per day of the report month, with the month total on every
    row (a window over at most 31 aggregated rows)."""
    month = report_month(as_of)
    per_day = (events.where((F.col("event_type") == F.lit("signup")) & _in_month("ts", month))
               .groupBy(F.to_date("ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("signups")))
    return per_day.withColumn("month_total",
                              F.sum("signups").over(Window.partitionBy()).cast("long"))


def daily_sales_report(orders: DataFrame, lineitem: DataFrame, as_of: _dt.date) -> DataFrame:
    """Baskets, revenue and units per day of the report month.  Lines are
    counted per order first, so the join carries one row per order."""
    month = report_month(as_of)
    baskets = orders.where(_in_month("o_orderdate", month)).select(
        "o_orderkey", F.to_date("o_orderdate").alias("day"), "o_totalprice")
    units = (lineitem.join(baskets.select("o_orderkey"),
                           lineitem["l_orderkey"] == baskets["o_orderkey"], "left_semi")
             .groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("units")))
    j = baskets.join(units, baskets["o_orderkey"] == units["l_orderkey"], "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("o_totalprice").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))


#: Named market segments; every other value, NULL included, is 'other'.
SEGMENT_BUCKETS = ["AUTOMOBILE", "BUILDING"]
OTHER_BUCKET = "other"


def category_share(customers: DataFrame, column: str = "c_mktsegment",
                   buckets: list[str] = SEGMENT_BUCKETS) -> DataFrame:
    """Count and two-decimal percentage per bucket; empty buckets show 0."""
    spark = customers.sparkSession
    bucket = F.when(F.col(column).isin(*buckets), F.col(column)).otherwise(F.lit(OTHER_BUCKET))
    counts = customers.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    labels = spark.createDataFrame([(b,) for b in [*buckets, OTHER_BUCKET]], "bucket string")
    j = labels.join(counts, "bucket", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy())
    pct = F.when(total > 0, F.round(n.cast("decimal(20,0)") * F.lit(100)
                                    / total.cast("decimal(20,0)"), 2)).otherwise(F.lit(0))
    return j.select("bucket", n.alias("customers"), pct.cast("decimal(5,2)").alias("percent"))


def top_regions(customers: DataFrame, nations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nations with most customers, blank names left out; ties by
    name.  ``orderBy().limit()`` plans as a per-partition top-k."""
    names = nations.where(
        F.col("n_name").isNotNull()
        & (F.regexp_replace("n_name", r"(?U)^\s+|\s+$", "") != F.lit(""))
    ).select("n_nationkey", "n_name")
    counts = (customers.join(names, customers["c_nationkey"] == names["n_nationkey"], "inner")
              .groupBy("n_name").agg(F.count(F.lit(1)).alias("customers")))
    top = counts.orderBy(F.col("customers").desc(), F.col("n_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("n_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "n_name", "customers")


def consolidate_order_lines(lineitem: DataFrame, parts: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Known-product lines summed per order and product, dated by order.

    Lines are summed first: the exchange for the orders join then follows the
    product join, so a product with very many lines can be split over tasks.
    """
    sums = lineitem.groupBy("l_orderkey", "l_partkey").agg(
        F.sum("l_quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    agg = sums.join(parts.select("p_partkey"),
                    sums["l_partkey"] == F.col("p_partkey"), "left_semi")
    dates = orders.select("o_orderkey", F.to_date("o_orderdate").alias("order_date"))
    return (agg.join(dates, agg["l_orderkey"] == dates["o_orderkey"], "left")
            .select("l_orderkey", "l_partkey", "quantity", "lines", "order_date"))


def price_baskets(lineitem: DataFrame, parts: DataFrame) -> DataFrame:
    """Basket total = sum of quantity x list price; unknown parts cost 0."""
    prices = parts.select("p_partkey", "p_retailprice")
    j = lineitem.select("l_orderkey", "l_partkey", "l_quantity").join(
        prices, F.col("l_partkey") == F.col("p_partkey"), "left")
    line = F.coalesce(F.col("l_quantity") * F.col("p_retailprice"), F.lit(0.0))
    return j.groupBy("l_orderkey").agg(F.sum(line).alias("basket_total"))


MEMBER_RATE = "0.90"


def exact_cents(price: F.Column) -> F.Column:
    """A price rounded half up to cents from the exact value of its double.

    2.675 is stored as slightly less and gives 2.67.  What follows the point is a whole
    multiple of 2 to the power -60 for any price near a half cent.  That multiple,
    in two halves of 30 bits so that products fit, decides.
    """
    size = F.abs(price)
    part = ((size - F.floor(size)) * F.lit(float(1 << 60))).cast("long")
    high, low = F.shiftright(part, 30), part.bitwiseAND(F.lit((1 << 30) - 1))
    # (200 * part + 2^60) / 2^61, rounded down
    rest = F.shiftright(high * 200 + F.shiftright(low * 200 + F.lit(1 << 60), 30), 31)
    cents = F.floor(size).cast("decimal(20,0)") * 100 + rest
    return (F.when(price < 0, -cents).otherwise(cents) / 100).cast("decimal(20,2)")


def member_discount(orders: DataFrame, rate: str = MEMBER_RATE) -> DataFrame:
    """First order of a customer at full price, later ones at ``rate``.

    Orders are numbered per customer by date (NULL first) and key with
    :func:`strata.operators.relational.number_within`, which spreads a very
    large customer over several tasks; an order without a customer is
    number 1.
    """
    cols = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    order = [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey").asc()]
    numbered = number_within(cols, "o_custkey", order, "__seq").unionByName(
        cols.where(F.col("o_custkey").isNull()).withColumn("__seq", F.lit(1)))
    price = exact_cents(F.col("o_totalprice"))
    charged = F.when(F.col("__seq") == 1, price).otherwise(
        F.round(price * F.lit(rate).cast("decimal(3,2)"), 2))
    return numbered.select("o_orderkey", "o_custkey",
                           F.col("__seq").cast("int").alias("order_seq"),
                           charged.cast("decimal(18,2)").alias("charged"))


def member_enrolment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One profile per ordering customer, dated at the first order."""
    firsts = first_by(orders.where(F.col("o_custkey").isNotNull()), ["o_custkey"],
                      [F.col("o_orderdate").isNull(), "o_orderdate", "o_orderkey"], [])
    prof = customers.select("c_custkey", "c_name", "c_nationkey")
    j = firsts.join(prof, firsts["o_custkey"] == prof["c_custkey"], "left")
    return j.select(F.col("o_custkey").alias("c_custkey"),
                    F.to_date("first.o1").alias("enroll_date"),
                    F.col("first.o2").alias("first_orderkey"), "c_name", "c_nationkey")


BASKET_SCHEMA = ("l_orderkey bigint, user_id string, money double, items string, "
                 "n_items int, dt string")


def basket_records(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One checkout record per order: user, amount and pipe-joined items in
    line order.  Line positions are collected per order, so an order's
    record is built in one task."""
    lines = lineitem.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.when(
            F.col("l_partkey").isNotNull(),
            F.struct("l_linenumber", "l_partkey")))).alias("lines"))
    items = F.transform("lines", lambda s: s["l_partkey"].cast("string"))
    o = orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    j = lines.join(o, lines["l_orderkey"] == o["o_orderkey"], "left")
    return j.select("l_orderkey", F.col("o_custkey").cast("string").alias("user_id"),
                    F.col("o_totalprice").alias("money"),
                    pack_items(items).alias("items"),
                    F.size("lines").cast("int").alias("n_items"),
                    F.date_format("o_orderdate", "yyyyMMdd").alias("dt"))


def write_basket_log(records: DataFrame, path: str) -> None:
    """Append headerless CSV files, one set per ``dt`` folder."""
    files.write_daily_csv(records, path, header=False, day_column="dt")


def read_basket_log(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Read basket files back, each record dated by its folder.  With
    ``month`` only that month's folders are listed and read.  Items are
    never NULL, so an empty field reads back as ''."""
    df = files.read_csv(spark, path, BASKET_SCHEMA, folders=f"dt={month}*" if month else "")
    return df.withColumn("items", F.coalesce(F.col("items"), F.lit("")))


def pack_items(items) -> F.Column:
    """Items joined by '|' ('' for none)."""
    return F.array_join(items, "|")


def unpack_items(col: str = "items") -> F.Column:
    """Pipe-joined items back to an array ('' gives an empty array)."""
    c = F.col(col)
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(c, r"\|"))


def daily_sales_from_files(records: DataFrame) -> DataFrame:
    """Baskets, revenue and units per day from basket log records."""
    return (records.where(F.col("dt").isNotNull())
            .groupBy(F.col("dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("baskets"), F.sum("money").alias("revenue"),
                 F.sum(F.size(unpack_items())).cast("long").alias("units")))


# ---------------------------------------------------------------------------
# runnable jobs over a folder of raw tables
# ---------------------------------------------------------------------------
SIGNUP_REPORT_DAY = _dt.date(2024, 1, 20)
SALES_REPORT_DAY = _dt.date(1998, 3, 10)
BASKET_MONTH = "199803"


def new_users_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_users_report(Tables(spark, base_dir).events, SIGNUP_REPORT_DAY)


def daily_sales_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_sales_report(t.orders, t.lineitem, SALES_REPORT_DAY)


def category_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_share(Tables(spark, base_dir).customer)


def top_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_regions(t.customer, t.nation)


def consolidate_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return consolidate_order_lines(t.lineitem, t.part, t.orders)


def price_baskets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_baskets(t.lineitem, t.part)


def member_discount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return member_discount(Tables(spark, base_dir).orders)


def member_enrolment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return member_enrolment(t.orders, t.customer)


def basket_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the basket log files and return them read back."""
    t = Tables(spark, base_dir)
    path = fresh_folder(spark, "basket-log")
    write_basket_log(basket_records(t.orders, t.lineitem), path)
    return read_basket_log(spark, path).select(
        "l_orderkey", "user_id", "money", "items", "n_items", "dt")


def basket_files_daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the basket log, then report one month from its files."""
    t = Tables(spark, base_dir)
    path = fresh_folder(spark, "basket-log")
    write_basket_log(basket_records(t.orders, t.lineitem), path)
    return daily_sales_from_files(read_basket_log(spark, path, BASKET_MONTH))


# ---------------------------------------------------------------------------
# The reports stated in DuckDB SQL over the raw tables, used by the tests.
# ---------------------------------------------------------------------------
NEW_USERS_REPORT_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS signups, sum(count(*)) OVER () AS month_total
FROM events
WHERE event_type = 'signup' AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-02-01'
GROUP BY 1
"""

DAILY_SALES_REPORT_SQL = """
WITH b AS (SELECT o_orderkey, CAST(o_orderdate AS DATE) AS day, o_totalprice FROM orders
           WHERE o_orderdate >= TIMESTAMP '1998-03-01' AND o_orderdate < TIMESTAMP '1998-04-01'),
u AS (SELECT l_orderkey, count(*) AS n FROM lineitem GROUP BY l_orderkey)
SELECT day, count(*) AS baskets, sum(o_totalprice) AS revenue,
       CAST(coalesce(sum(u.n), 0) AS BIGINT) AS units
FROM b LEFT JOIN u ON b.o_orderkey = u.l_orderkey GROUP BY day
"""

CATEGORY_SHARE_SQL = """
WITH c AS (SELECT CASE WHEN c_mktsegment IN ('AUTOMOBILE', 'BUILDING') THEN c_mktsegment
                       ELSE 'other' END AS bucket FROM customer),
l(bucket) AS (VALUES ('AUTOMOBILE'), ('BUILDING'), ('other')),
n AS (SELECT l.bucket, count(c.bucket) AS customers FROM l LEFT JOIN c ON l.bucket = c.bucket
      GROUP BY l.bucket),
t AS (SELECT sum(customers) AS total FROM n)
SELECT bucket, customers,
       CASE WHEN total > 0 THEN ((customers * 20000 + total) // (2 * total)) / 100.0
            ELSE 0 END AS percent
FROM n, t
"""

TOP_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, n_name) AS INTEGER) AS rank,
       n_name, customers
FROM (SELECT n_name, count(*) AS customers FROM customer JOIN nation ON c_nationkey = n_nationkey
      WHERE n_name IS NOT NULL AND trim(n_name) <> '' GROUP BY n_name)
ORDER BY customers DESC, n_name LIMIT 10
"""

CONSOLIDATE_ORDER_LINES_SQL = """
SELECT l_orderkey, l_partkey, sum(l_quantity) AS quantity, count(*) AS lines,
       CAST(o.o_orderdate AS DATE) AS order_date
FROM lineitem JOIN part ON l_partkey = p_partkey
LEFT JOIN orders o ON l_orderkey = o.o_orderkey
GROUP BY l_orderkey, l_partkey, o.o_orderdate
"""

PRICE_BASKETS_SQL = """
SELECT l_orderkey, sum(coalesce(l_quantity * p_retailprice, 0)) AS basket_total
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
"""

MEMBER_DISCOUNT_SQL = """
WITH s AS (
  SELECT o_orderkey, o_custkey, o_totalprice,
         CASE WHEN o_custkey IS NULL THEN 1
              ELSE row_number() OVER (PARTITION BY o_custkey
                                      ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey) END AS seq
  FROM orders
)
SELECT o_orderkey, o_custkey, CAST(seq AS INTEGER) AS order_seq,
       CASE WHEN seq = 1 THEN round(CAST(o_totalprice AS DECIMAL(18, 2)), 2)
            ELSE round(CAST(o_totalprice AS DECIMAL(18, 2)) * 0.90, 2) END AS charged
FROM s
"""

MEMBER_ENROLMENT_SQL = """
WITH f AS (SELECT o_custkey, min(o_orderdate) AS first_ts FROM orders
           WHERE o_custkey IS NOT NULL GROUP BY o_custkey),
k AS (SELECT f.o_custkey, min(o.o_orderkey) AS first_orderkey
      FROM f JOIN orders o ON o.o_custkey = f.o_custkey
       AND (o.o_orderdate = f.first_ts OR f.first_ts IS NULL)
      GROUP BY f.o_custkey)
SELECT f.o_custkey AS c_custkey, CAST(f.first_ts AS DATE) AS enroll_date, k.first_orderkey,
       c.c_name, c.c_nationkey
FROM f JOIN k ON f.o_custkey = k.o_custkey LEFT JOIN customer c ON c.c_custkey = f.o_custkey
"""

BASKET_LOG_SQL = """
SELECT l.l_orderkey, CAST(o.o_custkey AS VARCHAR) AS user_id, o.o_totalprice AS money,
       coalesce(string_agg(CAST(l.l_partkey AS VARCHAR), '|'
                           ORDER BY l.l_linenumber ASC NULLS FIRST, l.l_partkey)
                FILTER (WHERE l.l_partkey IS NOT NULL), '') AS items,
       CAST(count(l.l_partkey) AS INTEGER) AS n_items,
       strftime(o.o_orderdate, '%Y%m%d') AS dt
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
GROUP BY l.l_orderkey, o.o_custkey, o.o_totalprice, o.o_orderdate
"""

BASKET_FILES_DAILY_SALES_SQL = f"""
SELECT dt AS day, count(*) AS baskets, sum(money) AS revenue,
       CAST(sum(n_items) AS BIGINT) AS units
FROM ({BASKET_LOG_SQL}) r WHERE dt LIKE '199803%' GROUP BY dt
"""
