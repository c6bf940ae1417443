"""Reading invoice lines from files on a (shared) file system.

``read_dataset(spark, path)`` takes a file, a folder or a glob.  Each file
is read with the reader its extension names (CSV, TSV, JSON, XLSX, or a
ZIP archive's best member).  CSV and TSV files are cut into splits that many
tasks read; all others go through the executor-side decoders of the landing
scans, one task a file.  Typing is the same either way.  A single file
that is missing, unsupported, unreadable or lacks a required column fails
with a clear error, as the interactive ingest does.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import missing_columns
from basketry.session import checkpoint_dir
from basketry.sources import decoders, landing
from basketry.sources.delimited import read_delimited


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def _literal(path: str) -> str:
    """A path as a pattern that matches only itself."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines of every file at ``path`` and the per-source profile.

    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for an
    unsupported extension, an undecodable file or missing required columns.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"Dataset not found: {path}")
    # Decoded once into the shared checkpoint folder: the check below and the
    # returned tables read that copy instead of decoding the files again.
    checkpoint_dir(spark)
    decoded, split = read_delimited(spark, path)
    # Spark lists the files on the driver anyway; their contents aren't read here.
    others = [r["path"] for r in landing.read_landing_folder(spark, path).select("path")
              .join(split, "path", "left_anti").collect()]
    if others:
        whole = landing.from_binary_files(
            spark.read.format("binaryFile").load([_literal(p) for p in others]))
        decoded = decoded.unionByName(landing.decode_landing_files(whole))
    decoded = decoded.checkpoint(eager=True)
    # Only the first problem file (if any) comes back to the driver.
    problem = (landing.rejected_files(decoded)
               .join(landing.file_rows(decoded).select("path", "source", "header"), "path")
               .orderBy("path").limit(1).collect())
    if problem:
        row = problem[0]
        if row["reason"] == decoders.UNSUPPORTED:
            raise ValueError(f"Unsupported dataset format: {row['path']} (use CSV, TSV, JSON, "
                             "XLSX or a ZIP archive holding one of them)")
        if row["reason"] == "missing columns":
            raise ValueError(f"Missing required invoice-line columns in {row['source']}: "
                             f"{missing_columns(row['header'] or [])}")
        raise ValueError(f"Cannot load {row['path']}: {row['reason']}")
    lines = landing.loaded_lines(decoded)
    return lines, landing.dataset_profile(decoded).withColumn("source", F.col("source"))
