"""K-Means clustering of customers on their principal scores.

All starts, and all cluster counts when several are compared, are fitted
together: every round is one pass over the points that adds up the members of
each start's clusters, so ten starts cost as many jobs as one.

* Starts are chosen as k-means++ does, each next centre with a chance in
  proportion to its squared distance from the centres so far.  The chance comes
  from a hash of the customer number: of all points the one with the smallest
  ``-log(uniform hash) / squared distance`` wins, which is that draw.
* Coordinates are added as whole multiples of a small step, so sums are exact.

Neither depends on how the points are spread over partitions, so the clusters
don't either.  A start has settled when its clusters stay as they are.

Labels are renumbered by descending cluster size, ties by the smaller centre
coordinates, so label 0 is always the largest cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("pca_1", "pca_2", "pca_3")

#: Points whose coordinates are added at once; their sums stay exact in doubles.
BLOCK_BITS = 14


class NotConverged(RuntimeError):
    """The clusters of a start were still changing when the rounds ran out."""


@dataclass(frozen=True)
class ClusterFit:
    cost: float                              # within-cluster sum of squares
    seed: int
    sizes: tuple[int, ...]                   # by label
    centres: tuple[tuple[float, ...], ...]   # by label, the mean of its members


def squared_distances(points: list[np.ndarray], centre) -> np.ndarray:
    """Added up in the order of the coordinates, as :func:`nearest_centre` does."""
    total = 0.0
    for column, value in zip(points, centre):
        total = total + (column - value) * (column - value)
    return total


def _hashed_uniform(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A number in (0, 1) for every id hash, another one for each seed and step."""
    x = ids.view(np.uint64) + np.uint64((seed * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54


def column_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _next_centres(points: DataFrame, starts: dict[int, list]) -> dict[int, list]:
    """Every start with one more centre, unless no point is apart from those it has."""
    kind = "seed long, key double, at array<double>"

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *point = column_arrays(batch)
            if not len(ids):
                continue
            rows = []
            for seed, centres in starts.items():
                weight = np.ones(len(ids)) if not centres else np.minimum.reduce(
                    [squared_distances(point, c) for c in centres])
                with np.errstate(divide="ignore"):
                    keys = -np.log(_hashed_uniform(ids, seed, len(centres))) / weight
                best = np.lexsort((*point[::-1], keys))[0]
                if np.isfinite(keys[best]):
                    rows.append((seed, float(keys[best]), [float(p[best]) for p in point]))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("seed", "key", "at"), row)) for row in rows],
                pa.schema([("seed", pa.int64()), ("key", pa.float64()),
                           ("at", pa.list_(pa.float64()))]))

    won = points.mapInArrow(race, kind).groupBy("seed").agg(F.min(F.struct("key", "at")).alias("w"))
    chosen = {row["seed"]: tuple(row["w"]["at"]) for row in won.collect()}
    return {seed: centres + [chosen[seed]] if seed in chosen else centres
            for seed, centres in starts.items()}


def _members(points: DataFrame, fits: dict[int, list], step: float) -> dict[int, list]:
    """For each fit the exact members of its clusters: counts and sums in steps."""
    dims = len(points.columns) - 1
    names = ["fit", "cluster", "n", *(f"s{i}" for i in range(dims))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << BLOCK_BITS):
                _, *point = column_arrays(batch.slice(at, 1 << BLOCK_BITS))
                whole = [np.rint(p / step) for p in point]
                for fit, centres in fits.items():
                    label = np.argmin([squared_distances(point, c) for c in centres], axis=0)
                    sums = [np.bincount(label, w, len(centres)) for w in (None, *whole)]
                    for c, numbers in enumerate(zip(*sums)):
                        known = totals.setdefault((fit, c), [0] * (dims + 1))
                        for i, number in enumerate(numbers):
                            known[i] += int(number)
        rows = [(*key, *numbers) for key, numbers in totals.items() if numbers[0]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names)

    sums = points.mapInArrow(add, ", ".join(f"{n} long" for n in names)).groupBy("fit", "cluster").agg(
        *(F.sum(F.col(n).cast("decimal(20,0)")).alias(n) for n in names[2:]))
    members = {fit: [None] * len(centres) for fit, centres in fits.items()}
    for fit, cluster, *numbers in sums.collect():
        members[fit][cluster] = tuple(map(int, numbers))
    return members


def _published(members: list, seed: int, squares: float, step: float) -> ClusterFit:
    clusters = sorted((-m[0], tuple(s * step / m[0] for s in m[1:])) for m in members if m)
    between = sum(-n * sum(x * x for x in centre) for n, centre in clusters)
    return ClusterFit(max(squares - between, 0.0), seed, tuple(-n for n, _ in clusters),
                      tuple(centre for _, centre in clusters))


def fit_cluster_counts(points: DataFrame, counts: Iterable[int], seeds=range(42, 52),
                       max_iter: int = 300, features=SCORE_COLUMNS,
                       id_col: str = "CustomerID") -> dict[int, ClusterFit]:
    """The best fit of each cluster count in ``counts``, by within-cluster sum of squares.

    One start per seed; a start for few clusters begins with the first centres
    of the start for many.  Rounds repeat until no cluster changes;
    :class:`NotConverged` is raised after ``max_iter`` of them.  With fewer
    distinct points than clusters, a fit has one cluster for each of them.

    The points are read once per round and cached for it, so ``points`` should
    be a stored or checkpointed table.
    """
    counts, seeds = sorted(set(counts)), list(seeds)
    data = points.select(F.xxhash64(id_col).alias("_id"), *(F.col(f).cast("double") for f in features))
    data = data.cache()
    try:
        coordinates = [F.col(f) for f in features]
        largest, squares = data.agg(F.max(F.greatest(*map(F.abs, coordinates), F.lit(0.0))),
                                    F.sum(sum(c * c for c in coordinates))).first()
        if largest is None:
            raise ValueError("there are no points to cluster")
        # Whole multiples below 2 ** (53 - BLOCK_BITS) add up exactly within a block.
        step = 2.0 ** (int(np.frexp(largest)[1]) - 53 + BLOCK_BITS)
        starts: dict[int, list] = {seed: [] for seed in seeds}
        for _ in range(counts[-1]):
            starts = _next_centres(data, starts)
        fits = {i: (k, seed) for i, (k, seed) in enumerate((k, s) for k in counts for s in seeds)}
        moving = {i: starts[seed][:k] for i, (k, seed) in fits.items()}
        settled: dict[int, list] = {}
        before: dict[int, list] = {}
        for _ in range(max_iter):
            members = _members(data, moving, step)
            for fit, clusters in members.items():
                if clusters == before.get(fit):
                    settled[fit] = clusters
                    del moving[fit]
                else:
                    # A cluster that lost all members stays where it was.
                    moving[fit] = [tuple(s * step / m[0] for s in m[1:]) if m else old
                                   for m, old in zip(clusters, moving[fit])]
            before = members
            if not moving:
                break
        else:
            raise NotConverged(f"{len(moving)} starts did not settle in {max_iter} rounds")
    finally:
        data.unpersist()
    best: dict[int, ClusterFit] = {}
    for fit, (k, seed) in fits.items():
        found = _published(settled[fit], seed, squares, step)
        # A start that lost a cluster is taken only if all did.
        if k not in best or (-len(found.sizes), found.cost) < (-len(best[k].sizes), best[k].cost):
            best[k] = found
    return best


def fit_kmeans(points: DataFrame, k: int = 3, **options) -> ClusterFit:
    """The best of ten K-Means starts; options as for :func:`fit_cluster_counts`."""
    return fit_cluster_counts(points, [k], **options)[k]


def nearest_centre(fit: ClusterFit, features=SCORE_COLUMNS) -> Column:
    """The label of the nearest centre; ties go to the smaller label."""
    distances = []
    for label, centre in enumerate(fit.centres):
        total = F.lit(0.0)
        for feature, value in zip(features, centre):
            apart = F.col(feature) - F.lit(value)
            total = total + apart * apart
        distances.append(F.struct(total.alias("distance"), F.lit(label).alias("label")))
    return (F.least(*distances) if len(distances) > 1 else distances[0])["label"].cast("int")


def with_clusters(customers: DataFrame, fit: ClusterFit, features=SCORE_COLUMNS,
                  out_col: str = "cluster") -> DataFrame:
    """Adds ``out_col``: each customer's cluster label."""
    return customers.withColumn(out_col, nearest_centre(fit, features))
