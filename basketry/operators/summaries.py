"""Summaries of the customer table and of clean lines.

All of these reduce a large input to a handful of rows with a grouped
aggregation (partial on the map side, so hot groups are combined before
the shuffle).  Money is summed as exact decimals and returned as double,
so a total does not depend on the order rows were added in.  Sorted
results carry a 1-based ``pos`` column; the ordering always ends with the
group key, so ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, round_half_even
from basketry.operators.ranking import BANDED_CTE
from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.operators.rollup import ROLLUP_CTE

MONEY = "decimal(38,6)"


def exact_sum(col: str) -> F.Column:
    """Sum of a money column held to six decimals, as double."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def with_position(df: DataFrame, *order) -> DataFrame:
    """Adds ``pos`` (1-based) in the given order.

    Only used on small, already-limited results (a handful of rows).
    """
    return df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------ customer base

def customer_base_summary(customers: DataFrame) -> DataFrame:
    """One row: customers, mean spend, interpolated median order count."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("total_spend").alias("avg_spend"),
        F.median("order_count").cast("double").alias("median_orders"),
    )


def top_customer_share(customers: DataFrame, k: int = 10) -> DataFrame:
    """Percentage of all spend made by the ``k`` biggest spenders."""
    top = (customers.orderBy(F.desc("total_spend"), F.asc("CustomerID")).limit(k)
           .agg(F.sum(F.col("total_spend").cast(MONEY)).alias("_top")))
    total = customers.agg(F.sum(F.col("total_spend").cast(MONEY))).scalar()
    return top.select(
        F.try_divide(F.col("_top").cast("double") * 100.0,
                     F.when(total != 0, total.cast("double")))
        .alias("top_share"))


# ---------------------------------------------------------------- countries

def country_summary(customers: DataFrame) -> DataFrame:
    """Customers and revenue per non-null dominant country."""
    return (customers.filter(F.col("dominant_country").isNotNull())
            .groupBy("dominant_country")
            .agg(F.count(F.lit(1)).alias("customers"), exact_sum("total_spend").alias("revenue")))


def top_countries(customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with most customers, revenue breaking ties."""
    order = (F.desc("customers"), F.desc("revenue"), F.asc("dominant_country"))
    top = country_summary(customers).orderBy(*order).limit(k)
    return with_position(top, *order).select("pos", "dominant_country", "customers", "revenue")


def leading_country(customers: DataFrame) -> DataFrame:
    """The first row of :func:`top_countries`."""
    return top_countries(customers, 1).select("dominant_country", "customers", "revenue")


def top_countries_by_customers(customers: DataFrame, k: int = 10,
                               highlight: str = "United Kingdom") -> DataFrame:
    """The ``k`` countries with most customers, ``highlight`` flagged."""
    order = (F.desc("customers"), F.asc("dominant_country"))
    top = (customers.filter(F.col("dominant_country").isNotNull())
           .groupBy("dominant_country").agg(F.count(F.lit(1)).alias("customers"))
           .orderBy(*order).limit(k))
    return (with_position(top, *order)
            .withColumn("highlighted", F.col("dominant_country") == F.lit(highlight))
            .select("pos", "dominant_country", "customers", "highlighted"))


def segment_country_mix(customers: DataFrame) -> DataFrame:
    """Customers and revenue per dominant country and spend band."""
    return (customers.filter(F.col("dominant_country").isNotNull())
            .groupBy("dominant_country", "spend_segment")
            .agg(F.count(F.lit(1)).alias("customers"), exact_sum("total_spend").alias("revenue")))


# ------------------------------------------------------------------ segments

def spend_segment_summary(customers: DataFrame) -> DataFrame:
    """Customers and mean spend per spend band."""
    return customers.groupBy("spend_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("avg_spend"))


def highest_spend_segment(customers: DataFrame) -> DataFrame:
    """The band with the highest mean spend, ties to the smaller label."""
    return (spend_segment_summary(customers)
            .orderBy(F.desc("avg_spend"), F.asc("spend_segment")).limit(1)
            .select("spend_segment", "avg_spend"))


def frequency_behavior(customers: DataFrame, digits: int = 2) -> DataFrame:
    """Mean orders and recency per frequency band, alphabetical, rounded."""
    summary = customers.groupBy("frequency_segment").agg(
        round_half_even(F.avg("order_count"), digits).alias("avg_orders"),
        round_half_even(F.avg("recency_days"), digits).alias("avg_recency"))
    return with_position(summary, F.asc("frequency_segment")).select(
        "pos", "frequency_segment", "avg_orders", "avg_recency")


def rfm_cell_counts(customers: DataFrame) -> DataFrame:
    """Customers and mean spend per held band combination."""
    return customers.groupBy("spend_segment", "frequency_segment", "recency_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("avg_spend"))


def band_order(col: str, labels) -> F.Column:
    """Position of a band label in its natural (low to high) order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col)).cast("int")



# -------------------------------------------------------------- clean lines

def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Lines, invoices, customers and revenue per calendar month.

    Lines are first reduced to one row per (month, invoice, customer), so
    the two distinct counts work on invoices, not on lines.
    """
    per_invoice = (clean.withColumn("month", F.date_format("InvoiceDate", "yyyy-MM"))
                   .groupBy("month", "InvoiceNo", "CustomerID")
                   .agg(F.count(F.lit(1)).alias("_lines"),
                        F.sum(exact_line_total("Quantity", "UnitPrice")).alias("_revenue")))
    return per_invoice.groupBy("month").agg(
        F.sum("_lines").alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("_revenue").cast("double").alias("revenue"))


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Retention by acquisition month.

    ``cohort`` is the month of a customer's first clean purchase;
    ``month_offset`` counts calendar months from it to the month of
    activity.  ``customers`` are the cohort's customers buying in that
    month and ``revenue`` their spend then.  Lines are first reduced to
    one row per (customer, month), so the per-customer window only ever
    holds one row per month of activity.
    """
    monthly = (clean.withColumn("_month", F.date_trunc("month", "InvoiceDate"))
               .groupBy("CustomerID", "_month")
               .agg(F.sum(exact_line_total("Quantity", "UnitPrice")).alias("_revenue")))
    first = F.min("_month").over(Window.partitionBy("CustomerID"))
    tagged = monthly.withColumn("_cohort", first)
    offset = (F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort")
    return (tagged.groupBy(F.date_format("_cohort", "yyyy-MM").alias("cohort"),
                           offset.cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("_revenue").cast("double").alias("revenue")))


def country_month_revenue(clean: DataFrame) -> DataFrame:
    """Lines, customers and revenue per country and calendar month."""
    return (clean.filter(F.col("Country").isNotNull())
            .groupBy("Country", F.date_format("InvoiceDate", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("CustomerID").alias("customers"),
                 F.sum(exact_line_total("Quantity", "UnitPrice")).cast("double").alias("revenue")))


def hour_weekend_profile(clean: DataFrame) -> DataFrame:
    """Lines and exact revenue per weekend flag and hour."""
    return clean.groupBy("WeekendFlag", "InvoiceHour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(exact_line_total("Quantity", "UnitPrice")).cast("double").alias("revenue"))


# ------------------------------------------------------------------ clusters

def segment_transitions(before: DataFrame, after: DataFrame,
                        segment: str = "spend_segment") -> DataFrame:
    """Customers per (band before, band after) pair of two customer tables.

    A full outer join by customer number (one row per customer on each
    side), so customers present on one side only show a null band.
    """
    b = before.select("CustomerID", F.col(segment).alias("before_segment"))
    a = after.select("CustomerID", F.col(segment).alias("after_segment"))
    return (b.join(a, "CustomerID", "full")
            .groupBy("before_segment", "after_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Customers per cluster label, ascending."""
    return (clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cluster"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Size, centre and mean spend, orders and recency per cluster."""
    return (clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("pca_1").alias("centre_1"), F.avg("pca_2").alias("centre_2"),
        F.avg("pca_3").alias("centre_3"),
        F.avg("total_spend").alias("avg_spend"), F.avg("order_count").alias("avg_orders"),
        F.avg("recency_days").alias("avg_recency"))
        .orderBy("cluster"))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating what the summary queries return (view ``invoice_lines``).

_MONEY_SUM = "CAST(SUM(CAST({c} AS DECIMAL(38,6))) AS DOUBLE)"

CUSTOMER_BASE_SUMMARY_SQL = "WITH " + ROLLUP_CTE + """
SELECT COUNT(*) AS customers, AVG(total_spend) AS avg_spend,
       CAST(median(order_count) AS DOUBLE) AS median_orders FROM rollup"""

COUNTRY_SUMMARY_CTE = ROLLUP_CTE + """,
country_summary AS (
  SELECT dominant_country, COUNT(*) AS customers, """ + _MONEY_SUM.format(c="total_spend") + """
         AS revenue
  FROM rollup WHERE dominant_country IS NOT NULL GROUP BY dominant_country)"""

COUNTRY_SUMMARY_SQL = "WITH " + COUNTRY_SUMMARY_CTE + " SELECT * FROM country_summary"
TOP_COUNTRIES_SQL = "WITH " + COUNTRY_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, revenue DESC, dominant_country) AS INT)
         AS pos, dominant_country, customers, revenue
FROM country_summary ORDER BY pos LIMIT 5"""
LEADING_COUNTRY_SQL = "WITH " + COUNTRY_SUMMARY_CTE + """
SELECT dominant_country, customers, revenue FROM country_summary
ORDER BY customers DESC, revenue DESC, dominant_country LIMIT 1"""
TOP_COUNTRIES_BY_CUSTOMERS_SQL = "WITH " + ROLLUP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, dominant_country) AS INT) AS pos,
       dominant_country, customers, dominant_country = 'United Kingdom' AS highlighted
FROM (SELECT dominant_country, COUNT(*) AS customers FROM rollup
      WHERE dominant_country IS NOT NULL GROUP BY dominant_country)
ORDER BY pos LIMIT 10"""
TOP_CUSTOMER_SHARE_SQL = "WITH " + ROLLUP_CTE + """
SELECT CASE WHEN t = 0 THEN NULL ELSE CAST(top AS DOUBLE) * 100.0 / CAST(t AS DOUBLE) END
         AS top_share
FROM (SELECT SUM(CAST(total_spend AS DECIMAL(38,6))) AS t FROM rollup),
     (SELECT SUM(CAST(total_spend AS DECIMAL(38,6))) AS top FROM
        (SELECT total_spend FROM rollup ORDER BY total_spend DESC, CustomerID LIMIT 10))"""

MONTHLY_REVENUE_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT strftime(InvoiceDate, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(DISTINCT CustomerID) AS customers,
       CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)
         AS revenue
FROM clean GROUP BY 1"""
CUSTOMER_COHORTS_SQL = "WITH " + CLEAN_LINES_CTE + """,
monthly AS (
  SELECT CustomerID, date_trunc('month', InvoiceDate) AS m,
         SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS rev
  FROM clean GROUP BY 1, 2),
tagged AS (SELECT *, MIN(m) OVER (PARTITION BY CustomerID) AS c FROM monthly)
SELECT strftime(c, '%Y-%m') AS cohort,
       CAST((year(m) - year(c)) * 12 + month(m) - month(c) AS INT) AS month_offset,
       COUNT(*) AS customers, CAST(SUM(rev) AS DOUBLE) AS revenue
FROM tagged GROUP BY 1, 2"""
COUNTRY_MONTH_REVENUE_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT Country, strftime(InvoiceDate, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(DISTINCT CustomerID) AS customers,
       CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)
         AS revenue
FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2"""
HOUR_WEEKEND_PROFILE_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT WeekendFlag, InvoiceHour, COUNT(*) AS lines,
       CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)
         AS revenue
FROM clean GROUP BY 1, 2"""

SPEND_SEGMENT_SUMMARY_SQL = "WITH " + BANDED_CTE + """
SELECT spend_segment, COUNT(*) AS customers, AVG(total_spend) AS avg_spend
FROM banded GROUP BY spend_segment"""
HIGHEST_SPEND_SEGMENT_SQL = "WITH " + BANDED_CTE + """
SELECT spend_segment, AVG(total_spend) AS avg_spend FROM banded GROUP BY spend_segment
ORDER BY avg_spend DESC, spend_segment LIMIT 1"""
FREQUENCY_BEHAVIOR_SQL = "WITH " + BANDED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY frequency_segment) AS INT) AS pos, frequency_segment,
       round_even(AVG(order_count), 2) AS avg_orders, round_even(AVG(recency_days), 2)
         AS avg_recency
FROM banded GROUP BY frequency_segment"""
RFM_CELL_COUNTS_SQL = "WITH " + BANDED_CTE + """
SELECT spend_segment, frequency_segment, recency_segment, COUNT(*) AS customers,
       AVG(total_spend) AS avg_spend FROM banded GROUP BY ALL"""
SEGMENT_COUNTRY_MIX_SQL = "WITH " + BANDED_CTE + """
SELECT dominant_country, spend_segment, COUNT(*) AS customers,
       """ + _MONEY_SUM.format(c="total_spend") + """ AS revenue
FROM banded WHERE dominant_country IS NOT NULL GROUP BY ALL"""

_BANDED_WITH_FEED = BANDED_CTE.replace(
    "FROM invoice_lines)",
    """FROM (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
             CustomerID, Country FROM invoice_lines
             UNION ALL
             SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
             CustomerID, Country FROM line_feed))""")
SEGMENT_TRANSITIONS_SQL = """
SELECT before_segment, after_segment, COUNT(*) AS customers
FROM (WITH """ + BANDED_CTE + """ SELECT CustomerID, spend_segment AS before_segment FROM banded) b
FULL OUTER JOIN
     (WITH """ + _BANDED_WITH_FEED + """
      SELECT CustomerID, spend_segment AS after_segment FROM banded) a
USING (CustomerID)
GROUP BY ALL"""
