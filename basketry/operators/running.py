"""Running totals over a whole table without sending it to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir


def with_totals_before(df: DataFrame, order: Sequence, values: Sequence[str],
                       groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``<value>_before``, the sum over all earlier rows, and ``<value>_all``, over every row.

    Rows follow ``order`` (columns that leave no ties), within each group if
    there are any.  Each task sums one slice of the order; what lies before a
    slice comes from one row per slice and group, few enough to broadcast.
    """
    checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the slices are kept before they are read twice.
    sliced = (df.repartitionByRange(parts, *groups, *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    sums = sliced.groupBy(*groups, "_slice").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *groups, "_slice", *(F.sum(f"_{v}").over(earlier).alias(f"_{v}_offset") for v in values),
        *(F.sum(f"_{v}").over(whole).alias(f"{v}_all") for v in values))
    within = (Window.partitionBy(*groups, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumns({f"{v}_before": F.sum(v).over(within) for v in values})
            .join(F.broadcast(offsets), [*groups, "_slice"])
            .withColumns({f"{v}_before": F.coalesce(f"{v}_before", F.lit(0))
                          + F.coalesce(f"_{v}_offset", F.lit(0)) for v in values})
            .drop("_slice", *(f"_{v}_offset" for v in values)))
