"""Per-customer roll-up of clean invoice lines.

One aggregation turns clean lines into one behavioural row per customer.
Every measure is built from aggregates with a map-side partial step, so a
wholesale account that owns a large share of all lines is pre-aggregated
on every map task before the shuffle:

* ``order_count`` is the only distinct count.  Spark plans a single
  distinct aggregate as partial aggregation on (customer, invoice), a
  shuffle on that pair, then a final count per customer, so one customer's
  invoices are spread over many tasks.
* ``active_months`` (months of the year, 1 to 12) is exact as a bit mask:
  ``bit_count(bit_or(1 << month))``.  That avoids a second distinct count,
  which would make Spark expand every line once per distinct column.
* ``total_spend`` sums exact decimals (prices held to six decimals) and
  returns a double, so it does not depend on row order.
* ``dominant_country`` uses ``mode`` in its deterministic form: the most
  frequent non-null country, ties to the smallest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, whole_days_between
from basketry.operators.cleaning import CLEAN_LINES_CTE

ROLLUP_COLUMNS = (
    "CustomerID", "order_count", "total_quantity", "total_spend", "avg_unit_price",
    "avg_basket_size", "active_months", "shopping_hour_mean", "weekend_purchase_ratio",
    "dominant_country", "first_purchase", "last_purchase",
)


def _order_count():
    return F.count_distinct("InvoiceNo").alias("order_count")


def _active_months():
    # Python's shiftleft takes a constant shift only; the SQL form takes a column.
    return F.bit_count(F.bit_or(F.expr("shiftleft(1, InvoiceMonth)"))) \
        .cast("bigint").alias("active_months")


def _total_spend():
    return F.sum(exact_line_total("Quantity", "UnitPrice")).cast("double").alias("total_spend")


def _means():
    return [
        F.avg("UnitPrice").alias("avg_unit_price"),
        F.avg("Quantity").alias("avg_basket_size"),
        F.avg("InvoiceHour").alias("shopping_hour_mean"),
        F.avg("WeekendFlag").alias("weekend_purchase_ratio"),
    ]


def _dominant_country():
    return F.mode("Country", deterministic=True).alias("dominant_country")


def rollup_measures(order_count) -> list:
    """The eleven roll-up aggregates, in column order, for a given order count.

    Batch jobs count distinct invoices directly; the streaming roll-up
    passes a sum over first-seen invoices instead, since streaming
    aggregations cannot count distinct values.
    """
    means = _means()
    return [
        order_count.alias("order_count"),
        F.sum("Quantity").alias("total_quantity"),
        _total_spend(),
        means[0], means[1],
        _active_months(),
        means[2], means[3],
        _dominant_country(),
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
    ]


def customer_rollup(clean: DataFrame) -> DataFrame:
    """One row per customer with the eleven behavioural measures."""
    return clean.groupBy("CustomerID").agg(
        *rollup_measures(F.count_distinct("InvoiceNo"))).select(*ROLLUP_COLUMNS)


def customer_distinct_counts(clean: DataFrame) -> DataFrame:
    """Distinct invoices and distinct months of the year per customer."""
    return clean.groupBy("CustomerID").agg(_order_count(), _active_months())


def customer_totals(clean: DataFrame) -> DataFrame:
    """Units and exact spend per customer."""
    return clean.groupBy("CustomerID").agg(
        F.sum("Quantity").alias("total_quantity"), _total_spend())


def customer_means(clean: DataFrame) -> DataFrame:
    """Per-line means of price, quantity, hour and weekend flag per customer."""
    return clean.groupBy("CustomerID").agg(*_means())


def dominant_country(clean: DataFrame) -> DataFrame:
    """The most frequent non-null country per customer, ties to the smallest."""
    return clean.groupBy("CustomerID").agg(_dominant_country())


def purchase_bounds(clean: DataFrame) -> DataFrame:
    """First and last purchase time per customer."""
    return clean.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"))


def reference_date(clean: DataFrame) -> DataFrame:
    """One row: the latest purchase time among clean lines."""
    return clean.agg(F.max("InvoiceDate").alias("reference_date"))


def with_lifecycle(customers: DataFrame) -> DataFrame:
    """Adds lifespan and recency in whole days.

    The reference time is the latest ``last_purchase`` over all customers.
    It is computed once (one small aggregation) and attached as a
    wall-clock literal, so the many jobs that read the customer table do
    not each evaluate it again.
    """
    latest = customers.agg(F.max("last_purchase").alias("r")).first()["r"]
    ref = (F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz") if latest is not None
           else F.lit(None).cast("timestamp_ntz"))
    return (customers
            .withColumn("customer_lifespan_days",
                        whole_days_between("first_purchase", "last_purchase"))
            .withColumn("recency_days", whole_days_between("last_purchase", ref)))


def customer_lifecycle(customers: DataFrame) -> DataFrame:
    """``(CustomerID, customer_lifespan_days, recency_days)``."""
    return with_lifecycle(customers).select(
        "CustomerID", "customer_lifespan_days", "recency_days")


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating what the roll-up queries return (view ``invoice_lines``).

ROLLUP_CTE = CLEAN_LINES_CTE + """,
country_counts AS (
  SELECT CustomerID, Country, COUNT(*) AS k FROM clean WHERE Country IS NOT NULL
  GROUP BY CustomerID, Country),
dominant AS (
  SELECT CustomerID, Country AS dominant_country FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY k DESC, Country) AS rn
    FROM country_counts) WHERE rn = 1),
rollup AS (
  SELECT c.CustomerID, COUNT(DISTINCT InvoiceNo) AS order_count,
         CAST(SUM(Quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)
           AS total_spend,
         AVG(UnitPrice) AS avg_unit_price, AVG(Quantity) AS avg_basket_size,
         COUNT(DISTINCT InvoiceMonth) AS active_months,
         AVG(InvoiceHour) AS shopping_hour_mean, AVG(WeekendFlag) AS weekend_purchase_ratio,
         ANY_VALUE(d.dominant_country) AS dominant_country,
         MIN(InvoiceDate) AS first_purchase, MAX(InvoiceDate) AS last_purchase
  FROM clean c LEFT JOIN dominant d ON c.CustomerID = d.CustomerID
  GROUP BY c.CustomerID),
profiles AS (
  SELECT *,
    CAST((epoch_us(last_purchase) - epoch_us(first_purchase)) // 86400000000 AS BIGINT)
      AS customer_lifespan_days,
    CAST((epoch_us(MAX(last_purchase) OVER ()) - epoch_us(last_purchase)) // 86400000000
      AS BIGINT) AS recency_days
  FROM rollup)"""

CUSTOMER_ROLLUP_SQL = "WITH " + ROLLUP_CTE + " SELECT * FROM rollup"
CUSTOMER_DISTINCT_COUNTS_SQL = "WITH " + ROLLUP_CTE + \
    " SELECT CustomerID, order_count, active_months FROM rollup"
CUSTOMER_TOTALS_SQL = "WITH " + ROLLUP_CTE + \
    " SELECT CustomerID, total_quantity, total_spend FROM rollup"
CUSTOMER_MEANS_SQL = "WITH " + ROLLUP_CTE + """ SELECT CustomerID, avg_unit_price,
  avg_basket_size, shopping_hour_mean, weekend_purchase_ratio FROM rollup"""
DOMINANT_COUNTRY_SQL = "WITH " + ROLLUP_CTE + " SELECT CustomerID, dominant_country FROM rollup"
PURCHASE_BOUNDS_SQL = "WITH " + ROLLUP_CTE + \
    " SELECT CustomerID, first_purchase, last_purchase FROM rollup"
REFERENCE_DATE_SQL = "WITH " + CLEAN_LINES_CTE + \
    " SELECT MAX(InvoiceDate) AS reference_date FROM clean"
CUSTOMER_LIFECYCLE_SQL = "WITH " + ROLLUP_CTE + \
    " SELECT CustomerID, customer_lifespan_days, recency_days FROM profiles"
