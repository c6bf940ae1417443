"""Approximate statistics for very large inputs.

* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary merged
  across partitions).  Its rank error is at most ``1 / accuracy`` of the
  row count, and it always returns a value held by some row.
* Distinct customers per country use mergeable HyperLogLog sketches
  (``hll_sketch_agg``).  With ``lg_config_k = 14`` the relative standard
  error is about 0.8%; small cardinalities are kept as exact coupon lists
  inside the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def approx_median(customers: DataFrame, value: str = "order_count",
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median of ``value``, a value some row holds."""
    return customers.agg(
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("median_orders"))


def approx_deciles(customers: DataFrame, value: str = "total_spend",
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate deciles of ``value`` as ``(p, spend)`` rows."""
    ps = F.array(*[F.lit(round(0.1 * i, 1)) for i in range(1, 10)])
    q = F.percentile_approx(value, ps, accuracy)
    return (customers.agg(q.alias("_q"))
            .select(F.posexplode("_q").alias("_i", "_v"))
            .select(F.element_at(ps, F.col("_i") + 1).alias("p"),
                    F.col("_v").cast("double").alias("spend")))


def approx_distinct_by(clean: DataFrame, group: str = "Country", value: str = "CustomerID",
                       lg_config_k: int = 14, out: str = "customers") -> DataFrame:
    """Approximate distinct ``value`` count per non-null ``group``."""
    return (clean.filter(F.col(group).isNotNull())
            .groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).alias(out)))
