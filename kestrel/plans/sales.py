"""Sales reports over the order star: headers, lines and a calendar.

Tables: ``stock_orders`` (order_id, order_location, date_id),
``stock_details`` (order_id, row_no, item_id, item_qty, item_amount) and
``date_dim`` (date_id, the_year, ...). Money is summed as exact decimals
(amounts carry two decimals) and returned as double, so totals do not depend
on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import collect_sorted, cogroup, top_n_per_group, top_n_values
from kestrel.sources.catalog import catalog_load, save_as_table, unique_name
from kestrel.functions.text import strip_spaces
from kestrel.sources.tables import read_table

MONEY = "decimal(18,2)"


def money_sum(col: str = "item_amount"):
    """Exact sum of a two-decimal amount column."""
    return F.sum(F.col(col).cast(MONEY))


def normalise_location(col: str = "order_location"):
    """Store town with surrounding white space removed and lower-cased."""
    return F.lower(strip_spaces(col))


def load_star(spark: SparkSession, folder: str):
    orders = read_table(spark, folder, "stock_orders")
    details = read_table(spark, folder, "stock_details")
    dates = read_table(spark, folder, "date_dim")
    return orders, details, dates


def clean_lines_with_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Deduplicated lines joined to deduplicated headers on order_id.

    Header rows equal in order_id are copies, so headers are deduplicated on
    order_id alone and unused header columns are never read. Both
    deduplications combine copies per task before their shuffle, so a
    much-repeated order costs one row per task; lines are shuffled on all
    their columns, so one very large order spreads over many tasks, and
    adaptive execution splits that order's partition in the join.
    """
    o = orders.dropDuplicates(["order_id"])
    d = details.dropDuplicates()
    return d.join(o, "order_id", "inner")


def _dated(orders: DataFrame, details: DataFrame, dates: DataFrame) -> DataFrame:
    cal = dates.select("date_id", "the_year")
    return clean_lines_with_orders(orders, details).join(cal, "date_id", "inner")


def yearly_sales_of(orders: DataFrame, details: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year: distinct orders and exact total line amount, by year."""
    return (_dated(orders, details, dates)
            .groupBy("the_year")
            .agg(F.count_distinct("order_id").alias("orders"),
                 money_sum().cast("double").alias("amount"))
            .orderBy("the_year"))


def yearly_sales(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Yearly order count and sales, saved as a catalog table and read back."""
    result = yearly_sales_of(*load_star(spark, folder))
    return save_as_table(spark, result, table_name, order_by=["the_year"], prefix="yearly_sales")


def yearly_max_order_of(orders: DataFrame, details: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year, the largest order total; all-null orders have no total."""
    per_order = (_dated(orders, details, dates)
                 .groupBy("the_year", "order_id")
                 .agg(money_sum().alias("total"))
                 .where(F.col("total").isNotNull()))
    return per_order.groupBy("the_year").agg(F.max("total").cast("double").alias("max_amount"))


def yearly_max_order(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_max_order_of(*load_star(spark, folder))


def yearly_best_item_of(orders: DataFrame, details: DataFrame, dates: DataFrame) -> DataFrame:
    """Per year, the item(s) with the highest exact sales amount, ties kept.

    The per-year maximum (one row per year) is joined back to the
    per-(year, item) totals, instead of a window over whole years; adaptive
    execution broadcasts it after measuring its size at run time.
    """
    per_item = (_dated(orders, details, dates)
                .groupBy("the_year", "item_id")
                .agg(money_sum().alias("amount"))
                .where(F.col("amount").isNotNull()))
    best = per_item.groupBy("the_year").agg(F.max("amount").alias("amount"))
    return (per_item.join(best, ["the_year", "amount"], "inner")
            .select("the_year", "item_id", F.col("amount").cast("double").alias("amount")))


def yearly_best_item(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Yearly best item, saved as a catalog table and read back."""
    result = yearly_best_item_of(*load_star(spark, folder))
    return save_as_table(spark, result, table_name, prefix="yearly_best_item")


def location_totals_of(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Quantity and exact amount per normalised order location."""
    return (clean_lines_with_orders(orders, details)
            .groupBy(normalise_location().alias("location"))
            .agg(F.sum(F.col("item_qty").cast("bigint")).alias("qty"),
                 money_sum().cast("double").alias("amount")))


def location_totals(spark: SparkSession, folder: str) -> DataFrame:
    orders, details, _ = load_star(spark, folder)
    return location_totals_of(orders, details)


def top_items_per_location_of(orders: DataFrame, details: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` items with the highest exact amount in each location."""
    per_item = (clean_lines_with_orders(orders, details)
                .groupBy(normalise_location().alias("location"), "item_id")
                .agg(money_sum().alias("amount"))
                .where(F.col("amount").isNotNull()))
    ranked = top_n_per_group(per_item, "location",
                             [F.col("amount").desc(), F.col("item_id").asc()], n)
    return ranked.select("location", F.col("rank").cast("int"), "item_id",
                         F.col("amount").cast("double").alias("amount"))


def top_items_per_location(spark: SparkSession, folder: str) -> DataFrame:
    orders, details, _ = load_star(spark, folder)
    return top_items_per_location_of(orders, details)


def star_join_of(orders: DataFrame, details: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines joined to headers and calendar rows as stored; repeats multiply."""
    cal = dates.select("date_id", "the_year", "the_month")
    return (details.join(orders, "order_id", "inner")
            .join(cal, "date_id", "inner")
            .select("order_id", "row_no", "item_id", "item_qty", "item_amount",
                    "order_location", "date_id", "the_year", "the_month"))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return star_join_of(*load_star(spark, folder))


def first_key_total_of(details: DataFrame) -> DataFrame:
    """Total quantity of the item on the first line by (order_id, row_no, item_id).

    "First" is defined by an order, so the result does not depend on how
    rows are spread. The first row is a top-1, kept per task before merging.
    """
    first = (details.select("order_id", "row_no", "item_id")
             .orderBy("order_id", "row_no", "item_id").limit(1).select("item_id"))
    return (details.join(F.broadcast(first), "item_id", "inner")
            .groupBy("item_id")
            .agg(F.sum(F.col("item_qty").cast("bigint")).alias("total")))


def first_key_total(spark: SparkSession, folder: str) -> DataFrame:
    return first_key_total_of(read_table(spark, folder, "stock_details"))


def item_top_amounts(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each item's five largest line amounts, descending, padded with nulls."""
    details = read_table(spark, folder, "stock_details")
    return top_n_values(details, "item_id", "item_amount", n, "top5")


def order_items_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's item ids as a sorted list with duplicates."""
    details = read_table(spark, folder, "stock_details")
    return details.groupBy("order_id").agg(collect_sorted("item_id", keep_nulls=False).alias("items"))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order headers whose order_id is on no line."""
    orders, details, _ = load_star(spark, folder)
    return (orders.dropDuplicates()
            .join(details.select("order_id"), "order_id", "left_anti"))


def order_lines_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id on either side: header locations and line items, side by side."""
    orders, details, _ = load_star(spark, folder)
    return cogroup([(orders, "order_location", "locations"),
                    (details, "item_id", "items")], "order_id")


def sales_catalog_load(spark: SparkSession, folder: str, table_name: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Create the order-header catalog table if absent, append the orders, return it."""
    orders = read_table(spark, folder, "stock_orders")
    return catalog_load(spark, orders, table_name or unique_name("stock_orders"), location)


# Exact DuckDB statements of the same reports, used by the tests.
YEARLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
     d AS (SELECT DISTINCT * FROM stock_details)
SELECT t.the_year, count(DISTINCT o.order_id) AS orders,
       CAST(sum(CAST(d.item_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM d JOIN o ON d.order_id = o.order_id JOIN date_dim t ON o.date_id = t.date_id
GROUP BY t.the_year ORDER BY t.the_year
"""

YEARLY_MAX_ORDER_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
     d AS (SELECT DISTINCT * FROM stock_details),
     per AS (SELECT t.the_year, o.order_id, sum(CAST(d.item_amount AS DECIMAL(18,2))) AS total
             FROM d JOIN o ON d.order_id = o.order_id JOIN date_dim t ON o.date_id = t.date_id
             GROUP BY t.the_year, o.order_id)
SELECT the_year, CAST(max(total) AS DOUBLE) AS max_amount FROM per
WHERE total IS NOT NULL GROUP BY the_year
"""

YEARLY_BEST_ITEM_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
     d AS (SELECT DISTINCT * FROM stock_details),
     per AS (SELECT t.the_year, d.item_id, sum(CAST(d.item_amount AS DECIMAL(18,2))) AS amount
             FROM d JOIN o ON d.order_id = o.order_id JOIN date_dim t ON o.date_id = t.date_id
             GROUP BY t.the_year, d.item_id)
SELECT the_year, item_id, CAST(amount AS DOUBLE) AS amount FROM per
WHERE amount IS NOT NULL AND amount = (SELECT max(p2.amount) FROM per p2 WHERE p2.the_year = per.the_year)
"""

LOCATION_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
     d AS (SELECT DISTINCT * FROM stock_details)
SELECT lower(trim(o.order_location)) AS location, CAST(sum(d.item_qty) AS BIGINT) AS qty,
       CAST(sum(CAST(d.item_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM d JOIN o ON d.order_id = o.order_id
GROUP BY lower(trim(o.order_location))
"""

TOP_ITEMS_PER_LOCATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM stock_orders),
     d AS (SELECT DISTINCT * FROM stock_details),
     per AS (SELECT lower(trim(o.order_location)) AS location, d.item_id,
                    sum(CAST(d.item_amount AS DECIMAL(18,2))) AS amount
             FROM d JOIN o ON d.order_id = o.order_id
             GROUP BY lower(trim(o.order_location)), d.item_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY amount DESC, item_id) AS rank
           FROM per WHERE amount IS NOT NULL)
SELECT location, CAST(rank AS INTEGER) AS rank, item_id, CAST(amount AS DOUBLE) AS amount
FROM r WHERE rank <= 3
"""

STAR_JOIN_SQL = """
SELECT d.order_id, d.row_no, d.item_id, d.item_qty, d.item_amount, o.order_location,
       o.date_id, t.the_year, t.the_month
FROM stock_details d JOIN stock_orders o ON d.order_id = o.order_id
JOIN date_dim t ON o.date_id = t.date_id
"""

FIRST_KEY_TOTAL_SQL = """
WITH f AS (SELECT item_id FROM stock_details ORDER BY order_id, row_no, item_id LIMIT 1)
SELECT f.item_id, CAST(sum(d.item_qty) AS BIGINT) AS total
FROM stock_details d JOIN f ON d.item_id = f.item_id GROUP BY f.item_id
"""

ORDER_ITEMS_COLLECT_SQL = """
SELECT order_id, list_sort(list(item_id)) AS items FROM stock_details GROUP BY order_id
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT o.* FROM stock_orders o
WHERE NOT EXISTS (SELECT 1 FROM stock_details d WHERE d.order_id = o.order_id)
"""

SALES_CATALOG_LOAD_SQL = "SELECT * FROM stock_orders"

ITEM_TOP_AMOUNTS_SQL = """
SELECT item_id,
       list_resize(coalesce(list_sort(list(item_amount) FILTER (WHERE item_amount IS NOT NULL), 'DESC'),
                            []::DOUBLE[]), 5) AS top5
FROM stock_details GROUP BY item_id
"""

ORDER_LINES_COGROUP_SQL = """
WITH k AS (SELECT order_id FROM stock_orders UNION SELECT order_id FROM stock_details),
     l AS (SELECT order_id, list_sort(list(order_location), 'ASC', 'NULLS FIRST') AS locations
           FROM stock_orders GROUP BY order_id),
     i AS (SELECT order_id, list_sort(list(item_id), 'ASC', 'NULLS FIRST') AS items
           FROM stock_details GROUP BY order_id)
SELECT k.order_id, coalesce(l.locations, []::VARCHAR[]) AS locations, coalesce(i.items, []::BIGINT[]) AS items
FROM k LEFT JOIN l ON k.order_id = l.order_id LEFT JOIN i ON k.order_id = i.order_id
"""
