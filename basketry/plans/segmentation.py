"""The segmentation jobs with their written outputs.

``run_customer_features`` is the preprocessing job: it validates the
columns, builds the 28-column customer table, writes it as headed CSV and
records the explained-variance ratios.

``run_segmentation`` is the whole chain: the same customer table, then
K-Means on the principal scores, the clustered table, the three insight
reports and the cluster report.  The customer table is written once as
Parquet in the output folder and every later step reads that copy, so the
line aggregation runs once and lineage is cut before the iterative fit.
Missing columns fail the job before anything is written; a rerun replaces
every output.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import require_columns
from basketry.operators.clustering import ClusterFit, fit_kmeans, with_clusters
from basketry.operators.reduction import FeatureModel, explained_variance_frame
from basketry.paths import join_path
from basketry.plans.features import CUSTOMER_COLUMNS, build_customer_features
from basketry.plans.ingest import run_ingest
from basketry.plans.reports import cluster_report_lines, insight_report_lines
from basketry.sources.sinks import write_csv, write_parquet, write_text_lines

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureOutputs:
    customers: DataFrame
    model: FeatureModel
    explained_variance: DataFrame


def run_customer_features(lines: DataFrame, out_dir: str) -> FeatureOutputs:
    """Builds and writes the customer table; returns it read back."""
    spark = lines.sparkSession
    require_columns(lines)
    features = build_customer_features(lines)
    table_path = join_path(out_dir, "customer_features.parquet")
    write_parquet(features.table, table_path)
    customers = spark.read.parquet(table_path).select(*CUSTOMER_COLUMNS)
    write_csv(customers, join_path(out_dir, "data_preprocessed.csv"))
    ratios = explained_variance_frame(spark, features.model)
    write_parquet(ratios, join_path(out_dir, "explained_variance.parquet"))
    shares = [round(float(r), 4) for r in features.model.explained_variance_ratio[:3]]
    LOG.info("customers: %d; explained variance by component: %s", features.model.count, shares)
    return FeatureOutputs(customers, features.model, ratios)


@dataclass(frozen=True)
class SegmentationOutputs:
    customers: DataFrame
    clustered: DataFrame
    fit: ClusterFit
    explained_variance: DataFrame


def run_segmentation(lines: DataFrame, out_dir: str, k: int = 3) -> SegmentationOutputs:
    """The whole chain with every output written under ``out_dir``.

    The insight reports depend only on the customer table, so they are
    written by a concurrent job while K-Means fits.
    """
    spark = lines.sparkSession
    prepared = run_customer_features(lines, out_dir)
    customers = prepared.customers
    with ThreadPoolExecutor(max_workers=1) as pool:
        reports_done = pool.submit(write_insight_reports, customers, out_dir)
        fit = fit_kmeans(customers, k=k)
        clustered_path = join_path(out_dir, "clustered_customers.parquet")
        write_parquet(with_clusters(customers, fit), clustered_path)
        clustered = spark.read.parquet(clustered_path).select(*CUSTOMER_COLUMNS, "cluster")
        write_csv(clustered, join_path(out_dir, "clustered_customers.csv"))
        write_text_lines(cluster_report_lines(clustered, k), join_path(out_dir, "clusters.txt"))
        reports_done.result()
    return SegmentationOutputs(customers, clustered, fit, prepared.explained_variance)


def run_landing_segmentation(files: DataFrame, out_dir: str, k: int = 3) -> SegmentationOutputs:
    """From landed files to clustered customers in one go.

    ``files`` is a landing table or folder listing.  The ingest outputs (raw
    lines, rejected files with their reasons, profiles) go to ``ingest`` in
    ``out_dir``, those of :func:`run_segmentation` beside it.  Files that can't
    be loaded are quarantined and don't stop the job.
    """
    ingested = run_ingest(files, join_path(out_dir, "ingest"))
    return run_segmentation(ingested.lines, out_dir, k)


def write_insight_reports(customers: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``insight1.txt`` .. ``insight3.txt``; returns all report lines."""
    spark = customers.sparkSession
    lines_path = join_path(out_dir, "insight_lines.parquet")
    write_parquet(insight_report_lines(customers), lines_path)
    lines = spark.read.parquet(lines_path)
    for report in (1, 2, 3):
        write_text_lines(lines.filter(F.col("report") == report),
                         join_path(out_dir, f"insight{report}.txt"))
    return lines
