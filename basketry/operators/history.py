"""Customer bands as they stood at the end of every month.

Lines are first reduced to one row per customer and month of purchase.  Running
totals over those few rows give each customer's state after every purchase
month; it holds until the next one, so the snapshots in between are copies.
The bands rank all customers of a snapshot with :func:`with_rank_within`, which
never brings a whole snapshot into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, whole_days_between
from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.operators.ranking import SEGMENTS, band_expr, with_rank_within
from basketry.session import checkpoint_dir


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Per customer and purchase month: new invoices, exact spend and last purchase.

    An invoice with lines in several months counts in the first of them.
    """
    invoices = clean.groupBy(
        "CustomerID", "InvoiceNo", F.trunc("InvoiceDate", "month").alias("month")).agg(
        F.sum(exact_line_total("Quantity", "UnitPrice")).alias("spend"),
        F.max("InvoiceDate").alias("last"))
    place = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month"))
    return invoices.withColumn("is_new", (place == 1).cast("int")).groupBy("CustomerID", "month").agg(
        F.sum("is_new").alias("orders"), F.sum("spend").alias("spend"), F.max("last").alias("last"))


def segment_history(clean: DataFrame) -> DataFrame:
    """Orders, spend, recency and the three bands of every customer at each month's end.

    One snapshot per calendar month with a purchase, holding every customer
    known by then.  A snapshot of a single customer has no bands.
    """
    checkpoint_dir(clean.sparkSession)
    activity = monthly_activity(clean).checkpoint(eager=True)
    # One row per calendar month: few, however many customers there are.
    snapshots, latest = [], None
    for month, last in sorted(activity.groupBy("month").agg(F.max("last")).collect()):
        latest = last if latest is None else max(latest, last)
        snapshots.append(F.struct(F.lit(month).alias("month"), F.lit(
            latest.isoformat(sep=" ")).cast("timestamp_ntz").alias("latest")))
    by_month = Window.partitionBy("CustomerID").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = activity.select(
        "CustomerID", F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"),
        F.sum("orders").over(so_far).alias("order_count"),
        F.sum("spend").over(so_far).cast("double").alias("total_spend"),
        F.max("last").over(so_far).alias("last"))
    every = F.array(*snapshots) if snapshots else F.lit(None).cast(
        "array<struct<month: date, latest: timestamp_ntz>>")
    covered = F.filter(every, lambda s: (s["month"] >= F.col("since")) & (
        F.col("until").isNull() | (s["month"] < F.col("until"))))
    known = states.withColumn("at", F.explode(covered)).select(
        F.col("at.month").alias("month"), "CustomerID", "order_count", "total_spend",
        whole_days_between("last", F.col("at.latest")).alias("recency_days"))
    for value, band, labels in SEGMENTS:
        label = F.element_at(F.array(*map(F.lit, labels)), band_expr("_rank", "_n", len(labels)))
        known = (with_rank_within(known, "month", value, "_rank")
                 .withColumn(band, F.when(F.col("_n") >= 2, label)).drop("_rank", "_n"))
    return known


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the monthly snapshots (view ``invoice_lines``).

_BAND = ("CASE WHEN n >= 2 THEN {labels}[GREATEST(1, ((row_number() OVER (PARTITION BY month"
         " ORDER BY {v}, CustomerID) - 1) * 3 + n - 2) // GREATEST(n - 1, 1))] END AS {name}")

SEGMENT_HISTORY_SQL = "WITH " + CLEAN_LINES_CTE + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM clean),
known AS (
  SELECT month, CustomerID, COUNT(DISTINCT InvoiceNo) AS order_count,
         CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)
           AS total_spend, MAX(InvoiceDate) AS last
  FROM months JOIN clean ON InvoiceDate < month + INTERVAL 1 MONTH
  GROUP BY month, CustomerID),
dated AS (
  SELECT *, COUNT(*) OVER (PARTITION BY month) AS n,
         CAST((epoch_us(MAX(last) OVER (PARTITION BY month)) - epoch_us(last)) // 86400000000
           AS BIGINT) AS recency_days
  FROM known)
SELECT month, CustomerID, order_count, total_spend, recency_days,
  """ + ",\n  ".join(_BAND.format(labels=list(labels), v=value, name=name)
                    for value, name, labels in SEGMENTS) + " FROM dated"
