"""How likely each customer is to buy again soon, checked against what happened.

A small logistic model reads three facts of a customer's history up to some day:
on how many days they bought, how long ago the last purchase is and how long ago
the first.  It learns from the period before that day: from the histories as they
stood one period earlier, and who bought since.  The same recipe applied one
period back gives a forecast whose outcome is already known.

Histories are counted on a coarse logarithmic scale before the fit.  The counts
are whole numbers and few, however many customers there are, so the model does
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import whole_days_between
from basketry.session import checkpoint_dir

#: Steps of the logarithmic scale per factor of e.
STEPS = 4


def _levels(k: int, until: Column) -> list[Column]:
    """The history up to ``until`` as three levels: days with purchases, recency, tenure."""
    facts = (F.col(f"days_{k}"), whole_days_between(F.col(f"last_{k}"), until),
             whole_days_between(F.col("first"), until))
    return [F.round(F.log1p(fact) * STEPS).cast("int") for fact in facts]


def fit_logistic(levels: np.ndarray, bought: np.ndarray, total: np.ndarray,
                 ridge: float = 1.0) -> np.ndarray:
    """Weights (constant first) from counts per combination of levels, by Newton's method."""
    x = np.column_stack([np.ones(len(levels)), levels / STEPS])
    penalty = np.array([0.01] + [ridge] * levels.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(total @ np.logaddexp(0, z) - bought @ z + penalty @ w ** 2 / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (total * chance - bought) + penalty * weights
        curve = (x * (total * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-12:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def repeat_purchase_forecast(clean: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's chance of buying within ``days`` after the latest purchase of all.

    ``backtest_chance`` is the same estimate made ``days`` earlier from what was
    known then, ``bought`` whether the customer has bought since; both are null
    for customers who came later.  Estimates are null if no history is old enough.
    """
    checkpoint_dir(clean.sparkSession)
    latest = clean.agg(F.max("InvoiceDate").alias("latest")).first()["latest"]
    # The latest purchase, one period before it and two periods before it.
    ends = [F.lit(latest and (latest - timedelta(days=days * k)).isoformat(sep=" "))
            .cast("timestamp_ntz") for k in range(3)]
    time = F.col("InvoiceDate")
    by_day = clean.groupBy("CustomerID", F.to_date(time).alias("day")).agg(
        F.min(time).alias("first"),
        *(F.max(F.when(time <= end, time)).alias(f"last_{k}") for k, end in enumerate(ends)))
    histories = by_day.groupBy("CustomerID").agg(
        F.min("first").alias("first"),
        *(F.max(f"last_{k}").alias(f"last_{k}") for k in range(3)),
        *(F.count(f"last_{k}").alias(f"days_{k}") for k in range(3))).checkpoint(eager=True)

    def chance(k: int) -> Column:
        """The estimate as of end ``k``, learnt from the period that ends there."""
        known = histories.filter(F.col(f"last_{k + 1}").isNotNull())
        counts = known.groupBy(F.array(*_levels(k + 1, ends[k + 1])).alias("levels")).agg(
            F.count_if(F.col(f"last_{k}") > ends[k + 1]).alias("bought"),
            F.count(F.lit(1)).alias("total")).orderBy("levels").collect()
        if not counts:
            return F.lit(None).cast("double")
        weights = fit_logistic(*(np.array([r[c] for r in counts], float)
                                 for c in ("levels", "bought", "total")))
        score = F.lit(float(weights[0]))
        for weight, level in zip(weights[1:], _levels(k, ends[k])):
            score = score + F.lit(float(weight)) * level / STEPS
        return F.when(F.col(f"last_{k}").isNotNull(), 1 / (1 + F.exp(-score)))

    return histories.select(
        "CustomerID", chance(0).alias("chance"), chance(1).alias("backtest_chance"),
        F.when(F.col("last_1").isNotNull(), F.col("last_0") > ends[1]).alias("bought"))
