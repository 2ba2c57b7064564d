"""Order totals beside line items: what fanout does to a sum, and how to avoid it.

Joining orders to their line items repeats each order's total once per line. The jobs here count
line items per order first, so the joined rows are known without being made, and add up exactly,
in decimals. ``data_dir`` holds ``customer.parquet``, ``orders.parquet`` and ``lineitem.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prices are exact to this many places; sums leave room for 10^26 units.
PRICE = "decimal(20,4)"


def _orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with ``rows``: how many a left join to line items gives for each."""
    lines = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    counts = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count("*").alias("rows"))
    orders = spark.read.parquet(f"{data_dir}/orders.parquet").select(
        "o_orderkey", "o_custkey", F.coalesce(F.col("o_totalprice").cast(PRICE), F.lit(0)).alias("price"))
    return orders.join(counts, "o_orderkey", "left").withColumn("rows", F.coalesce("rows", F.lit(1)))


def _total(amount: Column) -> Column:
    return F.sum(amount).cast("double")


def overstated_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far order totals are overstated per market segment when summed after joining line items.

    One row per ``c_mktsegment`` with orders (NULL: no known customer or segment): ``order_count``,
    ``joined_rows``, ``order_total`` (each order once), ``joined_total`` (each order once per joined
    row) and ``overstatement``, the latter over the former, 0 if there is nothing to overstate.
    """
    customers = spark.read.parquet(f"{data_dir}/customer.parquet").select(
        F.col("c_custkey").alias("o_custkey"), "c_mktsegment")
    orders = _orders_with_lines(spark, data_dir).join(customers, "o_custkey", "left")
    totals = orders.groupBy("c_mktsegment").agg(
        F.count("*").alias("order_count"), F.sum("rows").alias("joined_rows"),
        _total(F.col("price")).alias("order_total"),
        _total(F.col("price") * F.col("rows").cast("decimal(12,0)")).alias("joined_total"),
    )
    share = F.when(F.col("order_total") == 0, F.lit(0.0)).otherwise(F.col("joined_total") / F.col("order_total"))
    return totals.withColumn("overstatement", share)


def allocated_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per supplier, each order's total split evenly over its line items.

    One row per ``l_suppkey`` (NULL: orders without line items, or items without a supplier):
    ``joined_rows``, ``order_count``, ``joined_total`` as the plain join would report it, and
    ``allocated_total``, which adds up to the orders' own total.
    """
    lines = spark.read.parquet(f"{data_dir}/lineitem.parquet").groupBy(
        F.col("l_orderkey").alias("o_orderkey"), "l_suppkey").agg(F.count("*").alias("own"))
    rows = _orders_with_lines(spark, data_dir).join(lines, "o_orderkey", "left")
    own, price = F.coalesce("own", F.lit(1)), F.col("price")
    joined = price * own.cast("decimal(12,0)")
    return rows.groupBy("l_suppkey").agg(
        F.sum(own).alias("joined_rows"), F.count("*").alias("order_count"), _total(joined).alias("joined_total"),
        _total((joined / F.col("rows").cast("decimal(12,0)")).cast("decimal(32,10)")).alias("allocated_total"),
    )
