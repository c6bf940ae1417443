"""Global ranking and quantile bands over the customer table.

A band is computed from a unique ascending rank ``r`` in ``1..n`` (ties
broken by customer number) with the edges of an equal-frequency cut of
the ranks: ``band = max(1, floor(((r - 1) * q + n - 2) / (n - 1)))``.
That is not ``ntile``: five customers in three bands split 2 / 1 / 2.

An unpartitioned window would send every customer to one task.  Instead
the rank is built from range partitions:

1. ``repartitionByRange`` on (value, id) and sort within partitions, so
   partition ``i`` holds a contiguous slice of the global order;
2. ``monotonically_increasing_id`` then encodes the partition index in its
   upper bits and the position within the partition in its lower 33 bits;
3. the result is checkpointed, because range bounds are sampled and could
   differ if the plan were evaluated again;
4. per-partition row counts (one row per partition, bounded by the
   partition count, so safe to broadcast) give running offsets, and
   ``rank = offset + position + 1``.

A heavily tied value is split across partitions by the id in the sort
key, so no partition holds more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.rollup import ROLLUP_CTE
from basketry.session import checkpoint_dir

POSITION_BITS = 33

# Band labels, lowest band first.
SPEND_LABELS = ("Low", "Medium", "High")
FREQUENCY_LABELS = ("Rare", "Regular", "Frequent")
RECENCY_LABELS = ("Fresh", "Active", "Dormant")


def with_global_rank(df: DataFrame, value: str, rank_col: str, id_col: str = "CustomerID",
                     num_partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` (1..n ascending by ``value``, then ``id_col``).

    All other columns ride along, so no join back is needed.  Also adds
    ``_n``, the row count, used by the band formula.
    """
    checkpoint_dir(df.sparkSession)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(parts, F.col(value).asc_nulls_first(),
                                        F.col(id_col).asc_nulls_first())
                  .sortWithinPartitions(F.col(value).asc_nulls_first(),
                                        F.col(id_col).asc_nulls_first())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    positioned = positioned.checkpoint(eager=True)
    positioned = positioned.withColumn("_part", F.shiftright(F.col("_pos"), POSITION_BITS))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(every).alias("_n"))
    mask = (1 << POSITION_BITS) - 1
    return (positioned.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(mask)) + 1)
            .drop("_part", "_pos", "_offset"))


def with_rank_within(df: DataFrame, group: str, value: str, rank_col: str,
                     id_col: str = "CustomerID") -> DataFrame:
    """Adds ``rank_col``, the rank by ``value``, then ``id_col``, within each ``group``.

    Works like :func:`with_global_rank` with the group first in the order, so a
    group spreads over as many partitions as its size asks for.  Also adds
    ``_n``, the number of rows of the group.
    """
    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in (group, value, id_col)]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
                  .withColumn("_part", F.shiftright(F.col("_pos"), POSITION_BITS)))
    # A partition holds a slice of the order: together as many rows as partitions and groups.
    slices = positioned.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        group, "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(whole).alias("_n"))
    return (positioned.join(F.broadcast(offsets), [group, "_part"])
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_part", "_pos", "_first", "_offset"))


def band_expr(rank_col: str, n_col: str, q: int):
    """The 1-based band of a rank for ``q`` equal-frequency bands."""
    r, n = F.col(rank_col), F.col(n_col)
    return F.greatest(F.lit(1), F.floor(((r - 1) * q + n - 2) / (n - 1))).cast("int")


def with_quantile_band(df: DataFrame, value: str, out_col: str, labels: Sequence[str],
                       id_col: str = "CustomerID") -> DataFrame:
    """Adds ``out_col``: the label of the band of each row's rank by ``value``.

    Needs at least two rows; one row has no distinct band edges.
    """
    q = len(labels)
    ranked = with_global_rank(df, value, "_rank", id_col)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), band_expr("_rank", "_n", q))
    checked = F.when(F.col("_n") >= 2, label).otherwise(
        F.raise_error(F.lit("quantile bands need at least two rows")))
    return ranked.withColumn(out_col, checked).drop("_rank", "_n")


SEGMENTS = (
    ("total_spend", "spend_segment", SPEND_LABELS),
    ("order_count", "frequency_segment", FREQUENCY_LABELS),
    ("recency_days", "recency_segment", RECENCY_LABELS),
)


def segment_labels(customers: DataFrame, value: str, out_col: str, labels,
                   id_col: str = "CustomerID") -> DataFrame:
    """``(id, out_col)``: one band per customer, ranked on two columns only."""
    return with_quantile_band(customers.select(id_col, value), value, out_col, labels,
                              id_col).select(id_col, out_col)


def with_segments(customers: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Adds spend, frequency and recency segments.

    Each band is ranked on a narrow ``(id, value)`` table, so only two
    columns go through each range shuffle and checkpoint; the three
    rankings are independent and run concurrently, and the labels are
    joined back to the customers by id.
    """
    with ThreadPoolExecutor(max_workers=len(SEGMENTS)) as pool:
        parts = list(pool.map(lambda seg: segment_labels(customers, *seg, id_col=id_col),
                              SEGMENTS))
    out = customers
    for part in parts:
        out = out.join(part, id_col)
    return out


def spend_rank(customers: DataFrame) -> DataFrame:
    """``(CustomerID, total_spend, spend_rank)`` with ranks 1..n."""
    return with_global_rank(customers.select("CustomerID", "total_spend"),
                            "total_spend", "spend_rank").drop("_n")


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the global rank and the bands (view ``invoice_lines``).

_BAND = ("{labels}[GREATEST(1, ((row_number() OVER (ORDER BY {v}, CustomerID) - 1) * 3 + n - 2)"
         " // (n - 1))]")

BANDED_CTE = ROLLUP_CTE + """,
banded AS (
  SELECT *, """ + _BAND.format(labels="['Low', 'Medium', 'High']", v="total_spend") + """
           AS spend_segment,
         """ + _BAND.format(labels="['Rare', 'Regular', 'Frequent']", v="order_count") + """
           AS frequency_segment,
         """ + _BAND.format(labels="['Fresh', 'Active', 'Dormant']", v="recency_days") + """
           AS recency_segment
  FROM (SELECT *, COUNT(*) OVER () AS n FROM profiles))"""

SPEND_RANK_SQL = "WITH " + ROLLUP_CTE + """
SELECT CustomerID, total_spend,
       row_number() OVER (ORDER BY total_spend, CustomerID) AS spend_rank FROM profiles"""
SPEND_SEGMENT_SQL = "WITH " + BANDED_CTE + " SELECT CustomerID, spend_segment FROM banded"
FREQUENCY_SEGMENT_SQL = "WITH " + BANDED_CTE + \
    " SELECT CustomerID, frequency_segment FROM banded"
RECENCY_SEGMENT_SQL = "WITH " + BANDED_CTE + " SELECT CustomerID, recency_segment FROM banded"
