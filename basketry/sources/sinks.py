"""Writers and read-back for the job outputs.

Tables are written with Spark's file committers, so a failed job leaves no
half-written result under the target name and a rerun simply overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Rows per CSV file.  A file is read back by one task, because quoted fields can hold line breaks.
CSV_FILE_ROWS = 500_000

CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, doubled inner quotes, whitespace kept, replacing ``path``.

    No file holds more than ``CSV_FILE_ROWS`` rows.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS)
     .options(**CSV_WRITE_OPTIONS).csv(path))


def read_csv_strings(spark: SparkSession, path: str, columns) -> DataFrame:
    """A headed CSV folder with every column read as text.

    ``multiLine`` lets quoted fields hold line breaks; it reads each file in
    one task, and :func:`write_csv` bounds a file's rows.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Parquet at ``path``, replacing what the job wrote there before."""
    df.write.mode("overwrite").parquet(path)


def write_text_lines(lines: DataFrame, path: str, order=("line_no",), text_col: str = "line"):
    """A small report as one UTF-8 text file (one partition), in line order."""
    (lines.repartition(1).sortWithinPartitions(*order).select(text_col)
     .write.mode("overwrite").option("lineSep", "\n").text(path))
