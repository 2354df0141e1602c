"""Sales summaries of the aggregated lake zone.

A sale is one order; its customer, nation and region come from left
lookups, so an order without a matching customer lands in the null group.
Each summary first combines orders per customer key (a partial aggregate
that shrinks the fact table to one row per customer before any join), then
joins the customer attributes and rolls the partials up to the report key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.lookups import sized_broadcast
from lakesmith.sources.tables import read_table

EXTRACT_DATE = dt.date(2026, 3, 31)


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("o_custkey")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.count("o_totalprice").alias("n_amounts"),
                 F.sum("o_totalprice").alias("amount_sum"),
                 F.min("o_totalprice").alias("amount_min"),
                 F.max("o_totalprice").alias("amount_max")))


def _rollup(partials: DataFrame, key: str, extract_date: dt.date, with_range: bool) -> DataFrame:
    aggs = [F.sum("n_sales").alias("total_sales"),
            F.sum("amount_sum").alias("total_revenue"),
            (F.sum("amount_sum") / F.sum("n_amounts")).alias("average_sale_amount")]
    if with_range:
        aggs += [F.min("amount_min").alias("min_sale_amount"),
                 F.max("amount_max").alias("max_sale_amount")]
    aggs.append(F.count_distinct("customer_name").alias("unique_customers"))
    out = partials.groupBy(key).agg(*aggs)
    cols = [key, F.lit(extract_date).alias("extract_date"), "total_sales", "total_revenue",
            "average_sale_amount"]
    if with_range:
        cols += ["min_sale_amount", "max_sale_amount"]
    return out.select(*cols, "unique_customers")


def sales_by_region_from(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame, extract_date: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per region: sales, revenue, average, smallest and largest sale, distinct customers."""
    per_cust = _orders_per_customer(orders.select("o_custkey", "o_totalprice"))
    geo = (sized_broadcast(nation.select("n_nationkey", "n_regionkey"))
           .join(sized_broadcast(region.select("r_regionkey", "r_name")),
                 F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    cust = (customer.select("c_custkey", F.col("c_name").alias("customer_name"), "c_nationkey")
            .join(sized_broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .select("c_custkey", "customer_name", F.col("r_name").alias("region")))
    partials = per_cust.join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
    return _rollup(partials, "region", extract_date, with_range=True)


def sales_by_category_from(orders: DataFrame, customer: DataFrame,
                           extract_date: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per customer segment: sales, revenue, average sale and distinct customers."""
    per_cust = _orders_per_customer(orders.select("o_custkey", "o_totalprice"))
    cust = customer.select("c_custkey", F.col("c_name").alias("customer_name"),
                           F.col("c_mktsegment").alias("product_category"))
    partials = per_cust.join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
    return _rollup(partials, "product_category", extract_date, with_range=False)


def sales_by_day_from(orders: DataFrame, extract_date: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per order date: sales, revenue and average sale."""
    return (orders.groupBy(F.to_date("o_orderdate").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("total_sales"),
                 F.sum("o_totalprice").alias("daily_revenue"),
                 F.avg("o_totalprice").alias("average_sale_amount"))
            .select("sale_date", F.lit(extract_date).alias("extract_date"), "total_sales",
                    "daily_revenue", "average_sale_amount"))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_region_from(read_table(spark, data_dir, "orders"),
                                read_table(spark, data_dir, "customer"),
                                read_table(spark, data_dir, "nation"),
                                read_table(spark, data_dir, "region"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_category_from(read_table(spark, data_dir, "orders"),
                                  read_table(spark, data_dir, "customer"))


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_day_from(read_table(spark, data_dir, "orders"))


# Expected results, stated as DuckDB SQL over the same tables.
SALES_BY_REGION_SQL = """
SELECT r.r_name AS region, DATE '2026-03-31' AS extract_date,
       count(*) AS total_sales, sum(o.o_totalprice) AS total_revenue,
       avg(o.o_totalprice) AS average_sale_amount, min(o.o_totalprice) AS min_sale_amount,
       max(o.o_totalprice) AS max_sale_amount, count(DISTINCT c.c_name) AS unique_customers
FROM orders o
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name
"""

SALES_BY_CATEGORY_SQL = """
SELECT c.c_mktsegment AS product_category, DATE '2026-03-31' AS extract_date,
       count(*) AS total_sales, sum(o.o_totalprice) AS total_revenue,
       avg(o.o_totalprice) AS average_sale_amount, count(DISTINCT c.c_name) AS unique_customers
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""

SALES_BY_DAY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS sale_date, DATE '2026-03-31' AS extract_date,
       count(*) AS total_sales, sum(o_totalprice) AS daily_revenue,
       avg(o_totalprice) AS average_sale_amount
FROM orders GROUP BY CAST(o_orderdate AS DATE)
"""
