"""Silhouettes from cluster sums against the pairwise definition."""

import numpy as np

from basketry import jobs
from basketry.operators.cluster_quality import cluster_count_study
from basketry.operators.clustering import fit_cluster_counts

KIND = "CustomerID long, pca_1 double, pca_2 double, pca_3 double"


def test_study_equals_the_pairwise_definition(spark):
    rnd = np.random.default_rng(6)
    xyz = np.vstack([rnd.normal(5 * (i % 4), 1.0, (75, 3)) for i in range(4)])
    xyz[0] = 400.0                                 # alone in its cluster
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(xyz)], KIND)
    fits = fit_cluster_counts(points, range(2, 6))
    pairs = ((xyz[:, None] - xyz) ** 2).sum(2)
    study = cluster_count_study(points, range(2, 6)).orderBy("k").collect()
    assert [r["k"] for r in study] == [2, 3, 4, 5]
    for row in study:
        centres = np.array(fits[row["k"]].centres)
        label = ((xyz[:, None] - centres) ** 2).sum(2).argmin(1)
        scores = []
        for i in range(len(xyz)):
            means = [pairs[i, label == c].sum() / max((label == c).sum() - (c == label[i]), 1)
                     for c in range(row["k"])]
            own = means.pop(label[i])
            scores.append((min(means) - own) / max(own, min(means)) if (label == label[i]).sum() > 1 else 0)
        assert np.isclose(row["silhouette"], np.mean(scores))
        assert np.isclose(row["wss"], sum(pairs[np.ix_(label == c, label == c)].sum() / 2 / (label == c).sum()
                                          for c in range(row["k"])))
        assert row["sizes"] == sorted(np.bincount(label), reverse=True)


def test_study_of_the_tables_obeys_its_laws(spark, small_dir):
    study = jobs.cluster_count_study(spark, small_dir).orderBy("k").collect()
    sizes = [r["customers"] for r in jobs.cluster_sizes(spark, small_dir).orderBy("cluster").collect()]
    assert [r["k"] for r in study] == list(range(2, 9)) and study[1]["sizes"] == sizes
    assert all(len(r["sizes"]) == r["k"] and sum(r["sizes"]) == sum(sizes) for r in study)
    assert all(a["wss"] >= b["wss"] for a, b in zip(study, study[1:]))
