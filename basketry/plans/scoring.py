"""A saved segmentation model, and customers placed in its clusters later.

The model is fitted once on the stored lines and written as three small tables
and one with a row per customer.  New lines then move customers through the
saved scaling, axes and clusters; nothing is fitted again, so clusters keep
their meaning from one scoring run to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import clean_transactions
from basketry.operators.clustering import (
    SCORE_COLUMNS, ClusterFit, fit_kmeans, nearest_centre, with_clusters,
)
from basketry.operators.reduction import (
    FeatureModel, fit_feature_model, with_scaled, with_scores,
)
from basketry.paths import join_path
from basketry.plans.features import customer_profiles
from basketry.plans.refresh import all_lines
from basketry.sources.sinks import write_parquet


@dataclass(frozen=True)
class SegmentationModel:
    features: FeatureModel
    clusters: ClusterFit
    customers: DataFrame          # (CustomerID, cluster) of the customers it was fitted on


def save_segmentation_model(lines: DataFrame, folder: str, k: int = 3) -> None:
    """Fit scaling, axes and clusters on all customers of ``lines`` and write them."""
    spark = lines.sparkSession
    profiles = customer_profiles(lines)
    model = fit_feature_model(profiles)
    scored = (profiles.transform(with_scaled, model).transform(with_scores, model)
              .select("CustomerID", *SCORE_COLUMNS).checkpoint(eager=True))
    fit = fit_kmeans(scored, k=k)
    features = [(i, name, mean, scale, [float(axis[i]) for axis in model.axes],
                 float(model.eigenvalues[i])) for i, (name, mean, scale) in enumerate(
        zip(model.features, model.means, model.scales))]
    write_parquet(spark.createDataFrame(
        features, "place int, feature string, mean double, deviation double, axes array<double>,"
                  " eigenvalue double"), join_path(folder, "features.parquet"))
    clusters = [(label, size, list(centre), fit.cost, fit.seed, model.count)
                for label, (size, centre) in enumerate(zip(fit.sizes, fit.centres))]
    write_parquet(spark.createDataFrame(
        clusters, "label int, size bigint, centre array<double>, cost double, seed bigint,"
                  " customers bigint"), join_path(folder, "clusters.parquet"))
    write_parquet(with_clusters(scored, fit).select("CustomerID", "cluster"),
                  join_path(folder, "customers.parquet"))


def load_segmentation_model(spark: SparkSession, folder: str) -> SegmentationModel:
    """Read a model that :func:`save_segmentation_model` wrote."""
    features = spark.read.parquet(join_path(folder, "features.parquet")).orderBy("place").collect()
    clusters = spark.read.parquet(join_path(folder, "clusters.parquet")).orderBy("label").collect()
    model = FeatureModel(
        tuple(r["feature"] for r in features), tuple(r["mean"] for r in features),
        tuple(r["deviation"] for r in features), np.array([r["axes"] for r in features]).T,
        np.array([r["eigenvalue"] for r in features]), clusters[0]["customers"])
    fit = ClusterFit(clusters[0]["cost"], clusters[0]["seed"], tuple(r["size"] for r in clusters),
                     tuple(tuple(r["centre"]) for r in clusters))
    return SegmentationModel(model, fit, spark.read.parquet(join_path(folder, "customers.parquet")))


def score_customers(model: SegmentationModel, profiles: DataFrame) -> DataFrame:
    """Place customers in the model's clusters.

    ``profiles`` has the model's unscaled features.  Returns the principal
    scores, the nearest cluster with its centre, and ``previous_cluster``, the
    customer's cluster when the model was fitted (null for a new customer).
    """
    scored = profiles.transform(with_scaled, model.features).transform(with_scores, model.features)
    label = nearest_centre(model.clusters)
    centre = F.element_at(F.lit([list(c) for c in model.clusters.centres]), F.col("cluster") + 1)
    return (scored.select("CustomerID", *SCORE_COLUMNS, label.alias("cluster"))
            .withColumns({f"centre_{i + 1}": centre[i] for i in range(len(SCORE_COLUMNS))})
            .join(model.customers.withColumnRenamed("cluster", "previous_cluster"), "CustomerID",
                  "left"))


def score_touched_customers(model: SegmentationModel, stored_lines: DataFrame,
                            new_lines: DataFrame) -> DataFrame:
    """Place every customer with a clean new line by all of the customer's lines.

    Lines equal in all columns count once across both tables.
    """
    touched = clean_transactions(new_lines).select("CustomerID").distinct()
    profiles = customer_profiles(all_lines(stored_lines, new_lines))
    return score_customers(model, profiles.join(touched, "CustomerID", "left_semi"))
