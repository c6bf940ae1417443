"""A saved segmentation model scores customers without being fitted again."""

import numpy as np

from basketry import jobs, tables
from basketry.operators.cleaning import clean_transactions
from basketry.plans import scoring
from tests.invoices import line, lines_frame


def test_new_lines_are_placed_by_the_saved_model(spark, small_dir, workdir):
    stored, new = tables.invoice_lines(spark, small_dir), tables.line_feed(spark, small_dir)
    scoring.save_segmentation_model(stored, workdir)
    files = {p.path: p for p in spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true").load(workdir).drop("modificationTime").collect()}
    model = scoring.load_segmentation_model(spark, workdir)
    got = {r["CustomerID"]: r for r in scoring.score_touched_customers(model, stored, new).collect()}
    assert set(got) == {r[0] for r in clean_transactions(new).select("CustomerID").collect()}

    # The saved model is that of the stored lines and stays as it was.
    clusters = {r["CustomerID"]: r["cluster"] for r in jobs.kmeans_clusters(spark, small_dir).collect()}
    assert {r["CustomerID"]: r["cluster"] for r in model.customers.collect()} == clusters
    after = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(workdir)
    assert {p.path: p for p in after.drop("modificationTime").collect()} == files

    centres = np.array(model.clusters.centres)
    for customer, row in got.items():
        point = np.array([row["pca_1"], row["pca_2"], row["pca_3"]])
        own = (row["centre_1"], row["centre_2"], row["centre_3"])
        assert own == tuple(centres[row["cluster"]])
        apart = ((centres - point) ** 2).sum(1)
        assert apart[row["cluster"]] <= apart.min() * (1 + 1e-12)
        assert row["previous_cluster"] == clusters.get(customer)


def test_redelivered_and_known_lines_move_nobody(spark, small_dir, workdir):
    stored = tables.invoice_lines(spark, small_dir)
    scoring.save_segmentation_model(stored, workdir)
    model = scoring.load_segmentation_model(spark, workdir)
    known = scoring.score_touched_customers(model, stored, stored).collect()
    assert len(known) == model.customers.count()
    assert all(r["cluster"] == r["previous_cluster"] for r in known)
    newcomer = lines_frame(spark, [line(77777777, "N1", time="2023-06-01 10:00")] * 2)
    rows = scoring.score_touched_customers(model, stored, newcomer).collect()
    assert [(r["CustomerID"], r["previous_cluster"]) for r in rows] == [(77777777, None)]
