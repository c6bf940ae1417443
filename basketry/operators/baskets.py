"""Which products are bought together.

A basket is one customer's invoice with its distinct products.  Only products
that are frequent on their own can be part of a frequent pair, so the others are
dropped before pairs are formed, which loses none.  A basket then holds at most
as many products as are frequent: fewer than the mean basket size divided by the
least support.  Baskets with many of them are dealt out in blocks, so that one
very large order does not keep a single task busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE

#: Products of a basket whose pairs one row stands for.
BLOCK_PRODUCTS = 50


def product_pairs(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that share at least ``least_percent`` of all baskets.

    One row per pair, the smaller code first, with the baskets that hold both,
    their share of all baskets (``support``), the share of the baskets of one
    product that hold the other (``confidence_ab``, ``confidence_ba``) and how
    many times more often they meet than independent products would (``lift``).
    """
    # One distinct row per basket and product; reused by every step below.
    contents = clean.select("CustomerID", "InvoiceNo", "StockCode").distinct().checkpoint()
    total = contents.select("CustomerID", "InvoiceNo").distinct().count()
    products = contents.groupBy("StockCode").agg(F.count(F.lit(1)).alias("held")).filter(
        F.col("held") * 100 >= total * least_percent)
    frequent = (contents.join(products.select("StockCode"), "StockCode")
                .groupBy("CustomerID", "InvoiceNo")
                .agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
                .filter(F.size("codes") > 1))
    blocks = frequent.select("codes", F.explode(F.sequence(
        F.lit(1), F.size("codes"), F.lit(BLOCK_PRODUCTS))).alias("first")).repartition(
        F.xxhash64("codes", "first"))
    pairs = blocks.select("codes", F.posexplode(F.slice("codes", F.col("first"), BLOCK_PRODUCTS))
                          .alias("place", "product_a"), "first").select(
        "product_a", F.explode(F.slice(
            "codes", F.col("first") + F.col("place") + 1, F.size("codes"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).filter(
        F.col("baskets") * 100 >= total * least_percent)
    a = products.select(F.col("StockCode").alias("product_a"), F.col("held").alias("held_a"))
    b = products.select(F.col("StockCode").alias("product_b"), F.col("held").alias("held_b"))
    both = F.col("baskets")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", (both / total).alias("support"),
        (both / F.col("held_a")).alias("confidence_ab"), (both / F.col("held_b")).alias("confidence_ba"),
        (both.cast("double") * total / F.col("held_a") / F.col("held_b")).alias("lift"))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the frequent pairs (view ``invoice_lines``).

PRODUCT_PAIRS_SQL = "WITH " + CLEAN_LINES_CTE + """,
contents AS (SELECT DISTINCT CustomerID, InvoiceNo, StockCode FROM clean),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT CustomerID, InvoiceNo FROM contents)),
held AS (SELECT StockCode, COUNT(*) AS h FROM contents GROUP BY StockCode),
pairs AS (
  SELECT a.StockCode AS product_a, b.StockCode AS product_b, COUNT(*) AS baskets
  FROM contents a JOIN contents b ON a.CustomerID = b.CustomerID AND a.InvoiceNo = b.InvoiceNo
    AND a.StockCode < b.StockCode
  GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / ha.h AS confidence_ab,
       baskets / hb.h AS confidence_ba, baskets * n / ha.h / hb.h AS lift
FROM pairs JOIN held ha ON ha.StockCode = product_a JOIN held hb ON hb.StockCode = product_b, total
WHERE baskets * 100 >= n"""
