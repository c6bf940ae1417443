"""Laws the operators must obey whatever the data or partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketry import jobs, tables
from basketry.operators import cleaning, ranking, reduction, rollup, summaries
from basketry.operators.clustering import fit_kmeans, with_clusters
from basketry.plans.features import build_customer_features


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 7)])
def test_global_rank_equals_row_number(spark, seed, parts):
    rnd = random.Random(seed)
    rows = [(i, float(rnd.choice([1, 1, 1, 2, 3, 5, 8]))) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "CustomerID long, v double").repartition(parts)
    got = ranking.with_global_rank(df, "v", "r", num_partitions=parts + 2)
    want = df.withColumn("r", F.row_number().over(Window.orderBy("v", "CustomerID")))
    assert sorted(map(tuple, got.select("CustomerID", "r").collect())) == \
        sorted(map(tuple, want.select("CustomerID", "r").collect()))
    banded = ranking.with_quantile_band(df, "v", "band", ("a", "b", "c"))
    counts = {r["band"]: r["count"] for r in banded.groupBy("band").count().collect()}
    assert sum(counts.values()) == 500


@pytest.fixture(scope="module")
def features(spark, small_dir):
    built = build_customer_features(tables.invoice_lines(spark, small_dir))
    return built.table.cache(), built.model


def test_z_scores_are_standard(features):
    table, model = features
    for f in reduction.SCALED_FEATURES:
        row = table.agg(F.avg(f).alias("m"), F.var_pop(f).alias("v")).first()
        assert abs(row["m"]) < 1e-9
        assert abs(row["v"] - 1.0) < 1e-9 or row["v"] == 0.0


def test_principal_axes(features):
    table, model = features
    axes = model.axes
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
    for a in axes:
        assert a[np.argmax(np.abs(a))] > 0
    for i, value in enumerate(model.eigenvalues[:3], start=1):
        row = table.agg(F.avg(f"pca_{i}").alias("m"), F.var_pop(f"pca_{i}").alias("v")).first()
        assert abs(row["m"]) < 1e-9
        assert abs(row["v"] - value) < 1e-9
    ratios = model.explained_variance_ratio[:3]
    assert all(ratios[i] >= ratios[i + 1] for i in range(2)) and ratios.sum() <= 1 + 1e-12


def test_kmeans_laws(features):
    table, _ = features
    fit = fit_kmeans(table)
    clustered = with_clusters(table, fit).cache()
    sizes = [r["customers"] for r in summaries.cluster_sizes(clustered).collect()]
    assert len(sizes) == 3 and sizes == sorted(sizes, reverse=True)
    assert sum(sizes) == table.count()
    means = {r["cluster"]: np.array([r["centre_1"], r["centre_2"], r["centre_3"]])
             for r in summaries.cluster_profiles(clustered).collect()}
    for r in clustered.select("cluster", "pca_1", "pca_2", "pca_3").collect():
        p = np.array([r["pca_1"], r["pca_2"], r["pca_3"]])
        own = np.sum((p - means[r["cluster"]]) ** 2)
        assert all(own <= np.sum((p - m) ** 2) + 1e-9 for m in means.values())


def test_kmeans_ignores_input_order(spark, features):
    table, _ = features
    a = with_clusters(table, fit_kmeans(table)).select("CustomerID", "cluster")
    shuffled = table.repartition(5, F.rand(7))
    b = with_clusters(shuffled, fit_kmeans(shuffled)).select("CustomerID", "cluster")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_rollup_ignores_partitioning(spark, small_dir):
    lines = tables.invoice_lines(spark, small_dir)
    a = rollup.customer_rollup(cleaning.clean_transactions(lines))
    b = rollup.customer_rollup(cleaning.clean_transactions(lines.repartition(6, F.rand(3))))
    cols = ["CustomerID", "order_count", "total_quantity", "total_spend", "active_months",
            "dominant_country", "first_purchase", "last_purchase"]
    assert sorted(map(tuple, a.select(*cols).collect())) == \
        sorted(map(tuple, b.select(*cols).collect()))


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rollup_plan_has_no_expand_and_no_python(spark, small_dir):
    plan = _plan(jobs.customer_rollup(spark, small_dir))
    assert "Expand" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(jobs.parse_invoice_date(spark, small_dir))
    assert "ReadSchema: struct<InvoiceDate:string>" in plan


def test_positive_filter_is_pushed_to_the_scan(spark, small_dir):
    lines = tables.invoice_lines(spark, small_dir)
    plan = _plan(cleaning.keep_positive_lines(lines))
    pushed = [x for x in plan.splitlines() if x.startswith("PushedFilters")]
    assert pushed and "GreaterThan(Quantity,0)" in pushed[0] and \
        "GreaterThan(UnitPrice,0.0)" in pushed[0]


def test_funnel_is_consistent(spark, small_dir):
    funnel = [r["rows"] for r in jobs.cleaning_funnel(spark, small_dir).orderBy("step").collect()]
    assert funnel == sorted(funnel, reverse=True)
    assert funnel[-1] == jobs.clean_transactions(spark, small_dir).count()
    raw = tables.invoice_lines(spark, small_dir).count()
    assert jobs.rejected_lines(spark, small_dir).count() + funnel[-1] == raw


def test_only_small_windows_are_unpartitioned(spark, small_dir):
    """The one window without partitions runs over per-partition counts."""
    df = jobs.spend_segment(spark, small_dir)
    jvm = df.sparkSession.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "sum(_rows" in line, line
