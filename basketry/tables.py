"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.paths import join_path
from basketry.session import read_in_small_parts, shuffle_in_small_parts


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def table_glob(folder: str, name: str) -> str:
    """A pattern for streams, which matches the table as one file and as a folder of files."""
    return join_path(folder, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    read_in_small_parts(spark)
    lines = read_table(spark, folder, "invoice_lines")
    shuffle_in_small_parts(lines)
    return lines


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")
