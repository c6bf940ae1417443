"""Settling cancellations against the purchases they undo.

For every customer and product the lines are followed in time.  The balance is
what was bought and not yet taken back; it can't fall below zero, so units
cancelled beyond it stay unmatched.  Such a floored balance is the plain running
total minus the lowest point it has reached, which takes two window sums and no
loop.

Lines of one customer, product, time and price are added up before the shuffle.
A product that a wholesale account buys very often thus has at most one row per
minute and cancellation price in its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, parse_invoice_date, to_customer_id
from basketry.operators.cleaning import (
    PARSE_DATE_SQL, REQUIRED_COLUMNS, TYPED_LINES_CTE, has_customer, is_positive, not_cancelled,
    passes, require_columns, typed_lines,
)
from basketry.operators.ranking import SPEND_LABELS, with_quantile_band


def is_cancellation():
    """Units given back at a positive price on a cancellation invoice."""
    price = F.col("UnitPrice")
    return ~not_cancelled() & (F.col("Quantity") < 0) & (price > 0) & ~F.isnan(price)


def settled_cancellations(lines: DataFrame) -> DataFrame:
    """Sales and cancellations per customer, product, time and cancellation price.

    Each row has ``gross``, the value of sales, or ``taken_back`` and
    ``unmatched``, the units of a cancellation by whether an earlier purchase
    covers them.  At equal times sales come first, then cheaper cancellations.
    """
    wanted = require_columns(lines).filter(
        has_customer() & (passes(not_cancelled() & is_positive()) | passes(is_cancellation())))
    distinct = (typed_lines(wanted).withColumn("time", parse_invoice_date("InvoiceDate"))
                .filter(F.col("time").isNotNull()).dropDuplicates(list(REQUIRED_COLUMNS)))
    is_sale = F.col("Quantity") > 0
    moves = distinct.groupBy(
        to_customer_id("CustomerID").alias("CustomerID"), "StockCode", "time",
        F.when(~is_sale, F.col("UnitPrice")).alias("price")).agg(
        F.sum("Quantity").alias("units"),
        F.sum(F.when(is_sale, exact_line_total("Quantity", "UnitPrice"))).alias("gross"))
    in_time = Window.partitionBy("CustomerID", "StockCode").orderBy(
        "time", F.col("price").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("total") - F.least(F.min("total").over(so_far), F.lit(0))
    followed = (moves.withColumn("total", F.sum("units").over(so_far))
                .withColumn("balance", balance)
                .withColumn("before", F.coalesce(F.lag("balance").over(in_time), F.lit(0))))
    taken_back = F.when(F.col("price").isNotNull(), F.col("before") - F.col("balance"))
    return followed.select(
        "CustomerID", "StockCode", "time", "price", "gross", taken_back.alias("taken_back"),
        (-F.col("units") - taken_back).alias("unmatched"))


def net_customer_spend(lines: DataFrame) -> DataFrame:
    """Gross, cancelled, unmatched and net spend of every customer with a sale.

    The two spend bands rank the same customers by gross and by net spend, so a
    band that rests on cancelled orders shows as a difference between them.
    """
    def total(value):
        return F.coalesce(F.sum(value), F.lit(0))

    spend = settled_cancellations(lines).groupBy("CustomerID").agg(
        F.sum("gross").alias("gross"),
        total(exact_line_total("taken_back", "price")).alias("cancelled"),
        total(exact_line_total("unmatched", "price")).alias("unmatched"))
    customers = spend.filter(F.col("gross").isNotNull()).select(
        "CustomerID", F.col("gross").cast("double").alias("gross_spend"),
        F.col("cancelled").cast("double").alias("cancelled_value"),
        F.col("unmatched").cast("double").alias("unmatched_value"),
        (F.col("gross") - F.col("cancelled")).cast("double").alias("net_spend"))
    for value, band in (("gross_spend", "gross_segment"), ("net_spend", "net_segment")):
        customers = with_quantile_band(customers, value, band, SPEND_LABELS)
    return customers


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the settled spend (view ``invoice_lines``).

_BAND = ("['Low', 'Medium', 'High'][GREATEST(1, ((row_number() OVER (ORDER BY {v}, CustomerID)"
         " - 1) * 3 + n - 2) // (n - 1))]")

NET_CUSTOMER_SPEND_SQL = "WITH " + TYPED_LINES_CTE + """,
lines AS (
  SELECT CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, StockCode, Quantity AS q,
         CAST(UnitPrice AS DECIMAL(18,6)) AS price, UnitPrice AS exact_price,
         """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ AS ts,
         starts_with(COALESCE(InvoiceNo, 'nan'), 'C') AS cancels
  FROM (SELECT DISTINCT * FROM typed)
  WHERE CustomerID IS NOT NULL AND UnitPrice > 0),
moves AS (
  SELECT * FROM lines WHERE ts IS NOT NULL AND ((NOT cancels AND q > 0) OR (cancels AND q < 0))),
running AS (
  SELECT *, SUM(q) OVER line_order AS total FROM moves
  WINDOW line_order AS (PARTITION BY CustomerID, StockCode
    ORDER BY ts, cancels, CASE WHEN cancels THEN exact_price END, q ROWS UNBOUNDED PRECEDING)),
floored AS (
  SELECT *, total - LEAST(0, MIN(total) OVER line_order) AS balance FROM running
  WINDOW line_order AS (PARTITION BY CustomerID, StockCode
    ORDER BY ts, cancels, CASE WHEN cancels THEN exact_price END, q ROWS UNBOUNDED PRECEDING)),
settled AS (
  SELECT *, CASE WHEN cancels THEN COALESCE(LAG(balance) OVER line_order, 0) - balance END AS taken
  FROM floored
  WINDOW line_order AS (PARTITION BY CustomerID, StockCode
    ORDER BY ts, cancels, CASE WHEN cancels THEN exact_price END, q)),
spend AS (
  SELECT CustomerID, SUM(CASE WHEN NOT cancels THEN CAST(q AS DECIMAL(18,0)) * price END) AS gross,
         COALESCE(SUM(CAST(taken AS DECIMAL(18,0)) * price), 0) AS cancelled,
         COALESCE(SUM(CASE WHEN cancels THEN CAST(-q - taken AS DECIMAL(18,0)) * price END), 0)
           AS unmatched
  FROM settled GROUP BY CustomerID),
customers AS (
  SELECT CustomerID, CAST(gross AS DOUBLE) AS gross_spend,
         CAST(cancelled AS DOUBLE) AS cancelled_value, CAST(unmatched AS DOUBLE) AS unmatched_value,
         CAST(gross - cancelled AS DOUBLE) AS net_spend, COUNT(*) OVER () AS n
  FROM spend WHERE gross IS NOT NULL)
SELECT CustomerID, gross_spend, cancelled_value, unmatched_value, net_spend,
       """ + _BAND.format(v="gross_spend") + """ AS gross_segment,
       """ + _BAND.format(v="net_spend") + """ AS net_segment
FROM customers"""
