"""K-Means settles on cluster means, whatever the number of partitions."""

import numpy as np
import pytest

from basketry.operators.clustering import (
    NotConverged, fit_cluster_counts, fit_kmeans, with_clusters,
)

KIND = "CustomerID long, pca_1 double, pca_2 double, pca_3 double"


@pytest.fixture()
def points(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, *map(float, rnd.normal(4 * (i % 3), 1.5, 3))) for i in range(300)]
    return spark.createDataFrame(rows, KIND)


def test_every_point_belongs_to_the_nearest_mean(points):
    fit = fit_kmeans(points)
    got = with_clusters(points, fit).toPandas()
    xyz = got[["pca_1", "pca_2", "pca_3"]].to_numpy()
    means = np.array([xyz[got["cluster"] == c].mean(0) for c in range(3)])
    apart = ((xyz[:, None] - means) ** 2).sum(2)
    assert (apart.argmin(1) == got["cluster"]).all()
    assert np.allclose(means, fit.centres) and np.isclose(apart.min(1).sum(), fit.cost)
    assert list(fit.sizes) == sorted(fit.sizes, reverse=True)
    assert list(fit.sizes) == np.bincount(got["cluster"]).tolist()


def test_partitions_and_row_order_change_nothing(points):
    fits = [fit_kmeans(p) for p in (points.coalesce(1), points.repartition(8),
                                    points.orderBy("pca_2").repartition(64))]
    assert [(f.seed, f.sizes, f.centres) for f in fits[1:]] == [
        (fits[0].seed, fits[0].sizes, fits[0].centres)] * 2


def test_several_cluster_counts_at_once_equal_single_fits(points):
    together = fit_cluster_counts(points, range(2, 7))
    costs = [together[k].cost for k in range(2, 7)]
    assert costs == sorted(costs, reverse=True)
    assert together[3].centres == fit_kmeans(points).centres


def test_a_fit_cut_short_is_an_error(points):
    with pytest.raises(NotConverged):
        fit_kmeans(points, seeds=[42], max_iter=1)


def test_few_distinct_points(spark):
    three = [(1, 0.0, 0.0, 0.0), (2, 5.0, 0.0, 0.0), (3, 0.0, 7.0, 0.0)]
    fit = fit_kmeans(spark.createDataFrame(three, KIND))
    assert fit.sizes == (1, 1, 1) and fit.cost == 0.0
    twice = spark.createDataFrame(three[:2] + [(4, 5.0, 0.0, 0.0)], KIND)
    assert fit_kmeans(twice).sizes == (2, 1)
    with pytest.raises(ValueError, match="no points"):
        fit_kmeans(twice.limit(0))
