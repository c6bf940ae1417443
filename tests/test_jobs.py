"""End-to-end jobs: written outputs, failure before writing, idempotent merges."""

import os

import pytest
from pyspark.sql import functions as F

from basketry import tables
from basketry.operators import cleaning
from basketry.plans.segmentation import run_landing_segmentation, run_segmentation
from basketry.plans.ingest import run_ingest
from tests.test_files import delimited, landed, zip_bytes


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_segmentation_writes_every_output(spark, small_dir, workdir):
    out = os.path.join(workdir, "seg")
    result = run_segmentation(tables.invoice_lines(spark, small_dir), out)
    for name in ("data_preprocessed.csv", "clustered_customers.csv", "insight1.txt",
                 "insight2.txt", "insight3.txt", "clusters.txt", "explained_variance.parquet"):
        assert os.path.isdir(os.path.join(out, name)), name
    report = [r.value for r in spark.read.text(os.path.join(out, "clusters.txt")).collect()]
    assert report[0] == "K-Means clustering summary (k=3)" and len(report) == 4
    header = spark.read.text(os.path.join(out, "clustered_customers.csv")).first().value
    assert header.split(",")[-1] == "cluster" and len(header.split(",")) == 29
    assert len(result.customers.columns) == 28
    first_count = result.clustered.count()
    # A rerun replaces the outputs rather than adding to them.
    again = run_segmentation(tables.invoice_lines(spark, small_dir), out)
    assert again.clustered.count() == first_count


def test_missing_column_fails_before_any_write(spark, small_dir, workdir):
    out = os.path.join(workdir, "broken")
    lines = tables.invoice_lines(spark, small_dir).drop("Country", "Quantity")
    with pytest.raises(ValueError, match=r"\['Country', 'Quantity'\]"):
        run_segmentation(lines, out)
    assert not os.path.exists(out)


def test_ingest_outputs(spark, small_dir, workdir):
    out = os.path.join(workdir, "ingest")
    result = run_ingest(tables.landing_files(spark, small_dir), out)
    profile = {r["source"]: r["rows"] for r in result.profile.collect()}
    loaded = {r["source"]: r["count"] for r in result.lines.groupBy("source").count().collect()}
    rejected = {r["path"] for r in result.rejected.collect()}
    for source, n in loaded.items():
        assert profile[source] == n
    assert all(not s.startswith(tuple(rejected)) for s in loaded)


def test_landed_files_are_segmented_beside_damaged_ones(spark, small_dir, workdir):
    """Spreading the lines over files, and files that can't be read, change nothing."""
    names = list(cleaning.REQUIRED_COLUMNS)
    stored = [[v or "" for v in r] for r in tables.invoice_lines(spark, small_dir).filter(
        "CustomerID < 140000").select(*(F.col(c).cast("string") for c in names)).collect()]
    half = len(stored) // 2
    sound = {"a.csv": delimited(",", rows=stored[:half]),
             "b.zip": zip_bytes([("x/b.tsv", delimited("\t", rows=stored[half - 50:]))])}
    damaged = {"cut.zip": sound["b.zip"][:300], "notes.txt": b"hello",
               "few.csv": delimited(",", header=names[:6], rows=[r[:6] for r in stored[:9]])}
    out = os.path.join(workdir, "mixed")
    got = run_landing_segmentation(landed(spark, sound | damaged), out)
    alone = run_landing_segmentation(
        landed(spark, {"all.csv": delimited(",", rows=stored[::-1])}), os.path.join(workdir, "one"))
    assert _sorted_rows(got.clustered.select("CustomerID", "spend_segment", "cluster")) == \
        _sorted_rows(alone.clustered.select("CustomerID", "spend_segment", "cluster"))
    rejected = spark.read.parquet(os.path.join(out, "ingest", "rejected_files.parquet")).collect()
    assert {r["path"]: r["reason"] for r in rejected} == {
        "cut.zip": "unreadable", "notes.txt": "unsupported format", "few.csv": "missing columns"}
    for name in ("ingest/raw_lines.parquet", "data_preprocessed.csv", "clustered_customers.csv",
                 "insight1.txt", "insight2.txt", "insight3.txt", "clusters.txt",
                 "explained_variance.parquet"):
        assert os.path.isdir(os.path.join(out, name)), name
