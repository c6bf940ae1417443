"""Distribution statistics behind the dashboard charts.

* a 40-bin equal-width histogram of customer spend, empty bins included;
* box-plot statistics of order count per spend band, whiskers at the
  furthest observed value within 1.5 IQR of the box (never inside it);
* the customers beyond those whiskers.

Scalars (min, max) are scalar subqueries; the histogram grid is
``spark.range(bins)`` and its counts have at most ``bins`` rows, and the
box-plot statistics have one row per band, so those joins are broadcast
explicitly.  Customers are never shuffled by band, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import BANDED_CTE, SPEND_LABELS
from basketry.operators.rollup import ROLLUP_CTE
from basketry.operators.summaries import band_order


def spend_histogram(customers: DataFrame, bins: int = 40, value: str = "total_spend") -> DataFrame:
    """Customers per equal-width spend bin, ``bins`` rows, empty bins included."""
    spark = customers.sparkSession
    lo0 = customers.agg(F.min(value)).scalar()
    hi0 = customers.agg(F.max(value)).scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    counts = (customers.select(
        F.least(F.lit(bins - 1), F.floor((F.col(value) - lo) / width)).cast("int").alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("customers")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Both sides have at most ``bins`` rows.
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("bin"))


def order_count_box(customers: DataFrame, group: str = "spend_segment",
                    value: str = "order_count", labels=SPEND_LABELS) -> DataFrame:
    """Quartiles and 1.5 IQR whiskers of ``value`` per group, in band order."""
    # Only one row per group and distinct value reaches the few groups.
    counted = customers.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_rows"))
    quart = counted.groupBy(group).agg(q.alias("_q")).select(
        group, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return (counted.join(F.broadcast(quart), group)
            .groupBy(group, "q1", "median", "q3").agg(
                F.min(F.when(F.col(value) >= F.col("q1") - reach, F.col(value))).alias("_lo"),
                F.max(F.when(F.col(value) <= F.col("q3") + reach, F.col(value))).alias("_hi"))
            .select(band_order(group, labels).alias("pos"), group, "q1", "median", "q3",
                    F.least(F.col("q1"), F.col("_lo").cast("double")).alias("whisker_low"),
                    F.greatest(F.col("q3"), F.col("_hi").cast("double")).alias("whisker_high"))
            .orderBy("pos"))


def order_count_outliers(customers: DataFrame, group: str = "spend_segment",
                         value: str = "order_count") -> DataFrame:
    """Rows of ``customers`` beyond their group's whiskers."""
    box = order_count_box(customers, group, value).select(group, "whisker_low", "whisker_high")
    return (customers.join(F.broadcast(box), group)
            .filter((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
            .select(group, "CustomerID", value))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the distribution queries (view ``invoice_lines``).

SPEND_HISTOGRAM_SQL = "WITH " + ROLLUP_CTE + """,
bounds AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM (SELECT MIN(total_spend) AS lo0, MAX(total_spend) AS hi0 FROM profiles)),
binned AS (
  SELECT CAST(LEAST(39, floor((total_spend - lo) / ((hi - lo) / 40.0))) AS INT) AS bin
  FROM profiles, bounds),
counts AS (SELECT bin, COUNT(*) AS c FROM binned GROUP BY bin)
SELECT CAST(g.i AS INT) AS bin, lo + g.i * ((hi - lo) / 40.0) AS lower,
       lo + (g.i + 1) * ((hi - lo) / 40.0) AS upper, CAST(COALESCE(c, 0) AS BIGINT) AS customers
FROM range(40) AS g(i) CROSS JOIN bounds LEFT JOIN counts ON counts.bin = g.i"""

BOX_CTE = BANDED_CTE + """,
quart AS (
  SELECT spend_segment, quantile_cont(order_count, 0.25) AS q1,
         quantile_cont(order_count, 0.5) AS median, quantile_cont(order_count, 0.75) AS q3
  FROM banded GROUP BY spend_segment),
box AS (
  SELECT q.spend_segment, q1, median, q3,
         LEAST(q1, MIN(order_count) FILTER (WHERE order_count >= q1 - 1.5 * (q3 - q1)))
           AS whisker_low,
         GREATEST(q3, MAX(order_count) FILTER (WHERE order_count <= q3 + 1.5 * (q3 - q1)))
           AS whisker_high
  FROM quart q JOIN banded b ON b.spend_segment = q.spend_segment
  GROUP BY q.spend_segment, q1, median, q3)"""

ORDER_COUNT_BOX_SQL = "WITH " + BOX_CTE + """
SELECT CAST(list_position(['Low', 'Medium', 'High'], spend_segment) AS INT) AS pos,
       spend_segment, q1, median, q3, CAST(whisker_low AS DOUBLE) AS whisker_low,
       CAST(whisker_high AS DOUBLE) AS whisker_high FROM box"""
ORDER_COUNT_OUTLIERS_SQL = "WITH " + BOX_CTE + """
SELECT b.spend_segment, CustomerID, order_count FROM banded b JOIN box x
  ON b.spend_segment = x.spend_segment
WHERE order_count < whisker_low OR order_count > whisker_high"""
