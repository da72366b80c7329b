"""Sales by year, nation and market segment, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.sales import money_sum
from kestrel.sources.tables import read_table


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, distinct customers and amount for each subset of year, nation and segment, the empty one included.

    ``by_year``, ``by_nation`` and ``by_segment`` say what a row is grouped
    by. Missing values are groups of their own. Orders without lines and lines
    without an order do not count.

    Lines are added up per order and orders per customer and year, so that
    only these totals are repeated for the subsets. A customer has one nation
    and segment but several years: one of these rows stands for the customer
    wherever years are put together, which leaves plain sums to be taken.
    """
    lines = read_table(spark, folder, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(money_sum("l_extendedprice").alias("amount"))
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    yearly = (orders.join(lines, "o_orderkey").groupBy("o_custkey", "year").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount")))
    in_year = F.col("o_custkey").isNotNull().cast("int")
    first_year = F.row_number().over(Window.partitionBy("o_custkey").orderBy("year")) == 1
    yearly = yearly.withColumn("in_year", in_year).withColumn("once", F.when(first_year, in_year).otherwise(0))

    customers = read_table(spark, folder, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey", F.col("c_mktsegment").alias("segment"))
    nations = read_table(spark, folder, "nation").select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    placed = yearly.join(customers, "o_custkey", "left").join(nations, "c_nationkey", "left")
    return (placed.cube("year", "nation", "segment")
            .agg(*((F.grouping(name) == 0).alias(f"by_{name}") for name in ("year", "nation", "segment")),
                 F.sum("orders").alias("orders"),
                 F.when(F.grouping("year") == 0, F.sum("in_year")).otherwise(F.sum("once")).alias("customers"),
                 F.sum("amount").cast("double").alias("amount"))
            .select("by_year", "by_nation", "by_segment", "year", "nation", "segment", "orders", "customers", "amount"))


SALES_CUBE_SQL = """
SELECT grouping(year) = 0 AS by_year, grouping(nation) = 0 AS by_nation, grouping(segment) = 0 AS by_segment, year, nation, segment,
       count(DISTINCT o_orderkey) AS orders, count(DISTINCT o_custkey) AS customers,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM (SELECT o_orderkey, o_custkey, l_extendedprice, year(o_orderdate) AS year, n_name AS nation, c_mktsegment AS segment
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey
      LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey)
GROUP BY CUBE (year, nation, segment)
"""
