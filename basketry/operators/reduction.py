"""Standardization and principal components of the customer features.

Both models are fitted with one distributed aggregation over the customer
table: the means, the population standard deviations and the population
covariances of the ten features.  Only those 75 numbers reach the driver;
the 10 x 10 covariance of the z-scores is decomposed there, and the
scores are plain column arithmetic with the loadings as literals.

The covariance of z-scores is ``covar_pop(x, y) / (sd_x * sd_y)``, so the
scaled columns never have to be materialized to fit the axes.  A constant
feature has scale 1 (its z-score is 0 everywhere) and zero covariance.
Each axis's sign makes its entry of largest absolute value positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.rollup import ROLLUP_CTE

# The ten behavioural features that are scaled and projected, in order.
MODEL_FEATURES = (
    "order_count", "total_quantity", "total_spend", "avg_unit_price", "avg_basket_size",
    "active_months", "shopping_hour_mean", "weekend_purchase_ratio",
    "customer_lifespan_days", "recency_days",
)

SCALED_FEATURES = tuple(f"scaled_{f}" for f in MODEL_FEATURES)


@dataclass(frozen=True)
class FeatureModel:
    """Scaling and principal-axis parameters fitted over all customers."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    axes: np.ndarray            # (components, features), rows are unit vectors
    eigenvalues: np.ndarray     # all eigenvalues, descending
    count: int

    @property
    def explained_variance_ratio(self) -> np.ndarray:
        """Every eigenvalue over their sum (the trace)."""
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)


def fit_feature_model(customers: DataFrame, features=MODEL_FEATURES, components: int = 3,
                      min_rows: int = 3, standardize: bool = True) -> FeatureModel:
    """Fits z-scores and the leading principal axes in one aggregation.

    With ``standardize=False`` the axes are those of the centred, unscaled
    features (scale 1 for every feature).
    """
    feats = tuple(features)
    pairs = list(combinations(range(len(feats)), 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)]
    aggs += [F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(feats)]
    aggs += [F.covar_pop(feats[i], feats[j]).alias(f"c{i}_{j}") for i, j in pairs]
    row = customers.agg(*aggs).first()
    n = int(row["n"])
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} customers, found {n}")
    means = tuple(float(row[f"m{i}"]) for i in range(len(feats)))
    sds = [float(row[f"s{i}"]) for i in range(len(feats))]
    constant = [sd == 0.0 for sd in sds]
    if standardize:
        scales = tuple(1.0 if c else sd for sd, c in zip(sds, constant))
    else:
        scales = tuple(1.0 for _ in sds)
    k = len(feats)
    cov = np.zeros((k, k))
    for i in range(k):
        cov[i, i] = 0.0 if constant[i] else (sds[i] / scales[i]) ** 2
    for i, j in pairs:
        v = 0.0 if (constant[i] or constant[j]) else \
            float(row[f"c{i}_{j}"]) / (scales[i] * scales[j])
        cov[i, j] = cov[j, i] = v
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    axes = vectors[:, :components].T.copy()
    for a in axes:
        pivot = int(np.argmax(np.abs(a)))
        if a[pivot] < 0:
            a *= -1.0
    return FeatureModel(feats, means, scales, axes, np.clip(values, 0.0, None), n)


def with_scaled(customers: DataFrame, model: FeatureModel) -> DataFrame:
    """Adds ``scaled_<feature>`` = (value - mean) / population deviation."""
    return customers.withColumns({
        f"scaled_{f}": (F.col(f) - F.lit(m)) / F.lit(s)
        for f, m, s in zip(model.features, model.means, model.scales)
    })


def with_scores(scaled: DataFrame, model: FeatureModel) -> DataFrame:
    """Adds ``pca_1``.. as dot products of the z-scores with the axes."""
    cols = {}
    for c, axis in enumerate(model.axes, start=1):
        expr = None
        for f, w in zip(model.features, axis):
            term = F.col(f"scaled_{f}") * F.lit(float(w))
            expr = term if expr is None else expr + term
        cols[f"pca_{c}"] = expr
    return scaled.withColumns(cols)


def loadings_frame(spark: SparkSession, model: FeatureModel) -> DataFrame:
    """The principal axes as ``(component, feature, loading)`` rows."""
    rows = [(c, f, float(w)) for c, axis in enumerate(model.axes, start=1)
            for f, w in zip(model.features, axis)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def explained_variance_frame(spark: SparkSession, model: FeatureModel) -> DataFrame:
    """Each kept component's share of the total variance."""
    ratios = model.explained_variance_ratio[: len(model.axes)]
    rows = [(i, float(r)) for i, r in enumerate(ratios, start=1)]
    return spark.createDataFrame(rows, "component int, ratio double")


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the z-scores (view ``invoice_lines``).

def _z(f: str) -> str:
    return (f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE "
            f"({f} - AVG({f}) OVER ()) / stddev_pop({f}) OVER () END AS scaled_{f}")


STANDARDIZE_FEATURES_SQL = "WITH " + ROLLUP_CTE + " SELECT CustomerID, " + \
    ", ".join(_z(f) for f in MODEL_FEATURES) + " FROM profiles"
