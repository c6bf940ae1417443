"""What each product sells, and which products carry the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, parse_invoice_date
from basketry.operators.cleaning import (
    CLEAN_LINES_CTE, PLACEHOLDER_DESCRIPTION, REQUIRED_COLUMNS, is_positive, not_cancelled, passes,
    require_columns, typed_lines,
)
from basketry.operators.running import with_totals_before
from basketry.operators.settlement import is_cancellation


def product_sales(lines: DataFrame) -> DataFrame:
    """One row per product with a sale, guest sales included.

    ``description`` is the text on most of the product's sales lines,
    ``customers`` counts known customers only, ``cancelled_units`` are the units
    given back.  Products in order of revenue are class A until those before
    hold 80 % of all revenue, then B until 95 %, then C.
    """
    is_sale = passes(not_cancelled() & is_positive())
    wanted = require_columns(lines).filter(is_sale | passes(is_cancellation()))
    distinct = (typed_lines(wanted).dropDuplicates(list(REQUIRED_COLUMNS))
                .filter(parse_invoice_date("InvoiceDate").isNotNull()))
    sold = F.col("Quantity") > 0
    products = distinct.groupBy("StockCode").agg(
        F.mode(F.when(sold, F.col("Description")), deterministic=True).alias("description"),
        F.sum(F.when(sold, F.col("Quantity"))).alias("units"),
        F.sum(F.when(sold, exact_line_total("Quantity", "UnitPrice"))).alias("revenue"),
        F.count_distinct(F.when(sold, F.col("CustomerID"))).alias("customers"),
        F.coalesce(F.sum(F.when(~sold, -F.col("Quantity"))), F.lit(0)).alias("cancelled_units"))
    ranked = with_totals_before(products.filter("units IS NOT NULL"),
                                [F.col("revenue").desc(), F.col("StockCode")], ["revenue"])
    percent = F.col("revenue_before") * 100
    return ranked.select(
        "StockCode", F.coalesce("description", F.lit(PLACEHOLDER_DESCRIPTION)).alias("description"),
        "units", F.col("revenue").cast("double").alias("revenue"), "customers", "cancelled_units",
        F.when(percent < F.col("revenue_all") * 80, "A").when(percent < F.col("revenue_all") * 95, "B")
        .otherwise("C").alias("revenue_class"))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the product table (view ``invoice_lines``).

PRODUCT_SALES_SQL = "WITH " + CLEAN_LINES_CTE + """,
moves AS (
  SELECT *, starts_with(COALESCE(InvoiceNo, 'nan'), 'C') AS cancels FROM deduped
  WHERE _ts IS NOT NULL AND UnitPrice > 0),
sales AS (SELECT * FROM moves WHERE NOT cancels AND Quantity > 0),
texts AS (
  SELECT StockCode, Description, row_number() OVER (
    PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS place
  FROM sales WHERE Description IS NOT NULL GROUP BY StockCode, Description),
returned AS (
  SELECT StockCode, SUM(-Quantity) AS cancelled FROM moves WHERE cancels AND Quantity < 0
  GROUP BY StockCode),
products AS (
  SELECT StockCode, SUM(Quantity) AS units, COUNT(DISTINCT CustomerID) AS customers,
         SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS revenue
  FROM sales GROUP BY StockCode),
ranked AS (
  SELECT *, SUM(revenue) OVER () AS total, COALESCE(SUM(revenue) OVER (
    ORDER BY revenue DESC, StockCode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM products)
SELECT StockCode, COALESCE(Description, 'Unknown Product') AS description,
       CAST(units AS BIGINT) AS units, CAST(revenue AS DOUBLE) AS revenue, customers,
       CAST(COALESCE(cancelled, 0) AS BIGINT) AS cancelled_units,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B'
         ELSE 'C' END AS revenue_class
FROM ranked LEFT JOIN (SELECT * FROM texts WHERE place = 1) USING (StockCode)
LEFT JOIN returned USING (StockCode)"""
