"""The command line runs a query and the whole segmentation job."""

import os

from basketry.__main__ import main


def test_query_command(spark, small_dir, workdir, capsys):
    assert main(["query", "top_countries", "--tables", small_dir, "--show", "5",
                 "--out", workdir]) == 0
    printed = capsys.readouterr().out
    assert "dominant_country" in printed
    assert os.path.isdir(os.path.join(workdir, "top_countries.parquet"))


def test_segment_command(spark, small_dir, workdir, capsys):
    out = os.path.join(workdir, "seg")
    assert main(["segment", "--tables", small_dir, "--out", out]) == 0
    assert "cluster sizes" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "clustered_customers.csv"))


def test_segment_command_on_a_dataset_file(spark, small_dir, workdir, capsys):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    dataset = os.path.join(workdir, "lines.csv")
    lines.toPandas().to_csv(dataset, index=False)
    out = os.path.join(workdir, "seg")
    assert main(["segment", "--dataset", dataset, "--out", out]) == 0
    assert "cluster sizes" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "clustered_customers.csv"))


def test_segment_command_on_a_landing_folder(spark, small_dir, workdir, capsys):
    lines = spark.read.parquet(os.path.join(small_dir, "invoice_lines.parquet"))
    landing = os.path.join(workdir, "landing")
    os.mkdir(landing)
    lines.toPandas().to_csv(os.path.join(landing, "lines.csv"), index=False)
    with open(os.path.join(landing, "broken.zip"), "wb") as f:
        f.write(b"PK not an archive")
    out = os.path.join(workdir, "seg")
    assert main(["segment", "--landing", landing, "--out", out]) == 0
    assert "cluster sizes" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(out, "ingest", "rejected_files.parquet")).count() == 1
