"""Products to suggest to each customer, by what others bought together.

Two products are similar if the same customers buy them.  A customer's score for
a product is the sum of its similarities to everything they bought, which is a
product of two matrices: purchases by customers, and similarities by products.
Both are cut into blocks of bounded size that Spark brings together, so no task
holds either matrix and no pair of customer and product is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.operators.ranking import with_global_rank

#: Pairs of products that one task holds as a table of numbers (8 bytes each).
BLOCK_CELLS = 16_000_000
#: Purchases per block of customers.
BLOCK_PURCHASES = 1_000_000
#: Numbers that are added up at a time; few enough to stay in a processor's cache.
STEP_CELLS = 500_000


def _by_customer(bought: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Customers, where the products of each start and end, and all products in that order."""
    bought = bought.sort_values(["CustomerID", "product"])
    customers, starts = np.unique(bought["CustomerID"].to_numpy(), return_index=True)
    return customers, starts, np.append(starts[1:], len(bought)), bought["product"].to_numpy()


def _pairs_of_block(products: int, width: int) -> Callable:
    """Counts how many customers of a block hold each product with each of a block of products."""

    def count(key: tuple, bought: pd.DataFrame) -> pd.DataFrame:
        first = key[1] * width
        table = np.zeros((products, width), np.int32)
        _, starts, ends, product = _by_customer(bought)
        for start, end in zip(starts, ends):
            own = product[start:end]
            low, high = np.searchsorted(own, [first, first + width])
            table[own[:, None], own[low:high] - first] += 1
        return pd.DataFrame({"columns": key[1], "product": np.arange(products),
                             "both": [row.tobytes() for row in table]})

    return count


def _sum_of_blocks(key: tuple, counted: pd.DataFrame) -> pd.DataFrame:
    """Adds up what was counted for some products in all blocks of customers."""
    sums: dict[int, np.ndarray] = {}
    for product, both in zip(counted["product"], counted["both"]):
        row = np.frombuffer(both, np.int32)
        sums[product] = sums[product] + row if product in sums else row
    return pd.DataFrame({"columns": key[0], "product": list(sums),
                         "both": [row.tobytes() for row in sums.values()]})


def bought_together(blocks: DataFrame, products: int, width: int) -> DataFrame:
    """``columns, product, both``: customers who hold a product and each of a block of products.

    ``blocks`` has each ``CustomerID`` and ``product`` once for every block of
    products (``columns``), with the customer's own block (``rows``).  ``both`` holds
    ``width`` counts of four bytes each.
    """
    kind = "columns int, product int, both binary"
    counted = blocks.groupBy("rows", "columns").applyInPandas(_pairs_of_block(products, width), kind)
    some = F.floor(F.col("product") / max(1, STEP_CELLS // (4 * width)))
    return counted.groupBy("columns", some).applyInPandas(_sum_of_blocks, kind)


def _best_of_block(products: int, width: int, suggestions: int) -> Callable:
    """Scores one block of customers on one block of products; returns each one's best."""

    def score(key: tuple, bought: pd.DataFrame, similar: pd.DataFrame) -> pd.DataFrame:
        first = key[1] * width
        held = np.ones(max(products, first + width))
        held[similar["product"]] = similar["held"]
        table = np.zeros((products, width))
        for one, both in zip(similar["product"], similar["both"]):
            table[one] = np.frombuffer(both, np.int32) / np.sqrt(held[one] * held[first:first + width])
        customers, starts, ends, product = _by_customer(bought)
        parts, at = [], 0
        while at < len(customers):
            # As many customers as fill one step, one at least.
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP_CELLS // width, "right")))
            rows = slice(starts[at], ends[stop - 1])
            totals = np.add.reduceat(table[product[rows]], starts[at:stop] - starts[at])
            owner = np.repeat(np.arange(stop - at), (ends - starts)[at:stop])
            own = product[rows] - first
            inside = (own >= 0) & (own < width)
            totals[owner[inside], own[inside]] = 0
            totals = np.round(totals, 6)
            best = np.argsort(-totals, axis=1, kind="stable")[:, :suggestions]
            parts.append(pd.DataFrame({
                "CustomerID": np.repeat(customers[at:stop], best.shape[1]),
                "product": (best + first).ravel(),
                "score": np.take_along_axis(totals, best, axis=1).ravel()}))
            at = stop
        found = pd.concat(parts) if parts else pd.DataFrame(
            {"CustomerID": [], "product": [], "score": []})
        return found[found["score"] > 0]

    return score


def recommend_products(clean: DataFrame, suggestions: int = 5) -> DataFrame:
    """The products each customer has not bought that match their purchases best.

    ``rank`` runs from 1 by score, ties by product code.  Products that share no
    customer with anything the customer bought are never suggested.
    """
    pairs = clean.select("CustomerID", "StockCode").distinct().checkpoint(eager=True)
    # Numbered in the order of their codes, so that ties follow the codes.
    numbered = with_global_rank(pairs.select("StockCode").distinct(), "StockCode", "product",
                                id_col="StockCode").select(
        "StockCode", (F.col("product") - 1).alias("product")).checkpoint(eager=True)
    bought = pairs.join(numbered, "StockCode").select("CustomerID", "product").checkpoint(eager=True)
    products, purchases = numbered.count(), bought.count()
    width = max(1, min(products, BLOCK_CELLS // max(products, 1)))
    column_blocks, row_blocks = -(-products // width), purchases // BLOCK_PURCHASES + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0))))

    left = bought.select(
        F.pmod(F.xxhash64("CustomerID"), F.lit(row_blocks)).cast("int").alias("rows"),
        every(column_blocks).alias("columns"), "CustomerID", "product")
    held = bought.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("held"))
    right = bought_together(left, products, width).join(held, "product").select(
        every(row_blocks).alias("rows"), "columns", "product", "held", "both")
    best = left.groupBy("rows", "columns").cogroup(right.groupBy("rows", "columns")).applyInPandas(
        _best_of_block(products, width, suggestions), "CustomerID long, product long, score double")
    order = Window.partitionBy("CustomerID").orderBy(F.col("score").desc(), "product")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= suggestions)
            .join(numbered, "product").select("CustomerID", "rank", "StockCode", "score"))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the suggestions (view ``invoice_lines``).

RECOMMEND_PRODUCTS_SQL = "WITH " + CLEAN_LINES_CTE + """,
bought AS (SELECT DISTINCT CustomerID, StockCode FROM clean),
held AS (SELECT StockCode, COUNT(*) AS h FROM bought GROUP BY StockCode),
likeness AS (
  SELECT a.StockCode AS a, b.StockCode AS b, COUNT(*) / sqrt(ANY_VALUE(ha.h) * ANY_VALUE(hb.h)) AS s
  FROM bought a JOIN bought b ON a.CustomerID = b.CustomerID AND a.StockCode <> b.StockCode
  JOIN held ha ON ha.StockCode = a.StockCode JOIN held hb ON hb.StockCode = b.StockCode
  GROUP BY a.StockCode, b.StockCode),
scores AS (
  SELECT CustomerID, b AS StockCode, round(SUM(s), 6) AS score FROM bought JOIN likeness ON a = StockCode
  GROUP BY CustomerID, b),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode) AS place
  FROM scores ANTI JOIN bought USING (CustomerID, StockCode) WHERE score > 0)
SELECT CustomerID, CAST(place AS INT) AS rank, StockCode, score FROM ranked WHERE place <= 5"""
