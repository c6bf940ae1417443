"""Comparing numbers of clusters on the customers' principal scores.

The silhouette is taken over squared distances.  The mean squared distance from
a customer to a cluster is the squared distance to the cluster's mean plus the
cluster's own variance, so it needs one small row per cluster and no pairs of
customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.clustering import (
    SCORE_COLUMNS, ClusterFit, column_arrays, fit_cluster_counts, squared_distances,
)


def _distances(batch: pa.RecordBatch, fit: ClusterFit) -> np.ndarray:
    """Squared distances to all centres, one column per label."""
    point = column_arrays(batch)
    return np.stack([squared_distances(point, c) for c in fit.centres], axis=1)


def _cluster_sums(points: DataFrame, fits: dict[int, ClusterFit]) -> dict[int, list]:
    """Members and summed squared distances of every cluster, by cluster count and label."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, fit in fits.items():
                apart = _distances(batch, fit)
                label = apart.argmin(1)
                own = np.bincount(label, apart.min(1), len(fit.centres))
                rows += [(k, c, int(n), float(s)) for c, (n, s) in enumerate(
                    zip(np.bincount(label, minlength=len(fit.centres)), own))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)], ["k", "cluster", "n", "squares"])

    sums = points.mapInArrow(add, "k long, cluster long, n long, squares double").groupBy(
        "k", "cluster").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))
    found = {k: [(0, 0.0)] * len(fit.centres) for k, fit in fits.items()}
    for row in sums.collect():
        found[row["k"]][row["cluster"]] = (row["n"], row["squares"])
    return found


def silhouettes(distances: np.ndarray, sizes: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Each point's silhouette from its squared distances to the cluster means.

    A point alone in its cluster scores 0, as does one that is no closer to its
    own cluster than to another.
    """
    rows = np.arange(len(distances))
    label = distances.argmin(1)
    mean = distances + variances
    size = sizes[label]
    # The point's own distance of 0 is no part of the mean to the other members.
    own = mean[rows, label] * size / np.maximum(size - 1, 1)
    mean[rows, label] = np.inf
    other = mean.min(1)
    larger = np.maximum(own, other)
    score = np.divide(other - own, larger, out=np.zeros(len(rows)), where=larger > 0)
    return np.where(size > 1, score, 0.0)


def cluster_count_study(customers: DataFrame, counts: Iterable[int] = range(2, 9),
                        features=SCORE_COLUMNS) -> DataFrame:
    """Within-cluster squares, mean silhouette and cluster sizes for each number of clusters."""
    spark = customers.sparkSession
    fits = fit_cluster_counts(customers, counts, features=features)
    points = customers.select(*(F.col(f).cast("double") for f in features))
    sums = _cluster_sums(points, fits)
    sizes = {k: np.array([n for n, _ in s]) for k, s in sums.items()}
    variances = {k: np.array([q / max(n, 1) for n, q in s]) for k, s in sums.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(silhouettes(_distances(batch, fit), sizes[k], variances[k]).sum())
                      for k, fit in fits.items()]
            yield pa.RecordBatch.from_arrays([pa.array(list(fits), pa.int64()), pa.array(scores)],
                                             ["k", "score"])

    scores = dict(points.mapInArrow(score, "k long, score double").groupBy("k").agg(
        F.sum("score")).collect())
    rows = [(k, float(sum(q for _, q in s)), scores[k] / int(sizes[k].sum()),
             sorted((int(n) for n in sizes[k]), reverse=True)) for k, s in sums.items()]
    return spark.createDataFrame(rows, "k int, wss double, silhouette double, sizes array<bigint>")
