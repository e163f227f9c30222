"""Which products are bought in the same order, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.sources.tables import Tables

LINES_AT_ONCE = 500


def order_of_line(number: str = "OrderNumber") -> Column:
    """The order that a line belongs to: its number up to the last hyphen, or all of it."""
    return F.regexp_replace(number, "(?s)-[^-]*$", "")


def bought_together(lines: DataFrame, order: str, product: str, at_once: int = LINES_AT_ONCE) -> DataFrame:
    """Every pair of different products that share an order, with counts of orders and lift.

    A product counts once per order. The pairs of a basket grow with the square of its
    size, so a basket of more than ``at_once`` products is dealt out: each part of it meets
    the whole basket in a task of its own, and pairs are counted there before they move.
    """
    bought = lines.select(F.col(order).alias("o"), F.col(product).alias("p")).dropna().distinct()
    parts = bought.groupBy("o").agg(F.count(F.lit(1)).alias("n"))
    baskets = bought.join(parts.filter("n > 1").select(
        "o", F.ceil(F.col("n") / at_once).cast("int").alias("parts")), "o")
    one = baskets.select("o", F.pmod(F.hash("p"), "parts").alias("part"), F.col("p").alias("product_a"))
    other = baskets.select("o", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.col("p").alias("product_b"))
    pairs = (one.join(other, ["o", "part"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = bought.groupBy("p").agg(F.count(F.lit(1)).alias("orders"))
    every = lines.filter(F.col(order).isNotNull()).agg(F.count_distinct(order)).first()[0]
    lift = (F.col("orders_together") * F.lit(float(every))) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the stored orders."""
    facts = Tables(spark, data_dir).prior_fact
    return bought_together(facts.select(order_of_line().alias("order"), "ProductId"), "order", "ProductId")


# The pairs of products that share a stored order (DuckDB).
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT regexp_replace(OrderNumber, '-[^-]*$', '') AS o, ProductId AS p
                FROM prior_fact),
orders AS (SELECT p, COUNT(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS together
          FROM bought a JOIN bought b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, together AS orders_together, x.n AS orders_a, y.n AS orders_b,
       together * CAST((SELECT COUNT(DISTINCT o) FROM bought) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN orders x ON x.p = product_a JOIN orders y ON y.p = product_b"""
