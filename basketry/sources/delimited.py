"""Reading large CSV and TSV files with many tasks each.

Spark cuts a text file into splits of whole lines.  Each split is parsed on its
own, and the records before it, one number per split, give its rows their
numbers in the file.  Columns are then picked by the names in the file's first
record.

A quoted field may hold line breaks, and a split can't tell whether it begins
inside one.  Files with such a field, and files with damaged text, are named in
``None`` records and left to the decoder of whole files.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import REQUIRED_COLUMNS
from basketry.session import scratch_path
from basketry.sources import decoders
from basketry.sources.landing import LINE_COLUMNS

DELIMITED_FILES = "*.[cCtT][sS][vV]"

_RECORDS = pa.schema([("path", pa.string()), ("split", pa.int64()), ("place", pa.int64()),
                      ("fields", pa.list_(pa.string()))])


def split_records(lines: list[bytes], delimiter: str) -> Iterator[list[str] | None]:
    """The record on each line; blank lines have none.

    One ``None`` ends the records if a line isn't UTF-8 or leaves a quoted field open.
    """
    csv.field_size_limit(sys.maxsize)
    try:
        text = "\n".join(line.removesuffix(b"\r").decode("utf-8") for line in lines)
    except UnicodeDecodeError:
        yield None
        return
    text, held = decoders.hold_returns(text)
    # The line added at the end shows whether the last one is complete.
    reader = csv.reader([*text.split("\n"), ""], delimiter=delimiter, quotechar='"', doublequote=True)
    for number, record in enumerate(reader, start=1):
        if reader.line_num != number:
            yield None
            return
        if record:
            yield record if held is None else [v.replace(held, "\r") for v in record]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records with their place in the split; a task reads a split from start to end."""
    current, place = None, 0
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("path", "split", "value")))
        out: dict[str, list] = {name: [] for name in _RECORDS.names}
        for (path, split), group in groupby(rows, key=lambda r: r[:2]):
            if (path, split) != current:
                current, place = (path, split), 0
            delimiter = "\t" if decoders.extension_of(path) == ".tsv" else ","
            for fields in split_records([r[2] for r in group], delimiter):
                for name, value in zip(_RECORDS.names, (path, split, place, fields)):
                    out[name].append(value)
                place += 1
        yield pa.RecordBatch.from_pydict(out, schema=_RECORDS)


def read_delimited(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The CSV and TSV files at ``path`` in the layout of decoded landing files.

    Returns their rows (raw texts, with one row per file for its header) and the
    ``path`` of each file that was read this way.
    """
    files = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", DELIMITED_FILES).load(path))
    # The path is written as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    out = scratch_path(spark, "delimited-records")
    (files.select(name.alias("path"), F.col("_metadata.file_block_start").alias("split"),
                  F.col("value").cast("binary").alias("value"))
     .mapInArrow(_parse, "path string, split long, place long, fields array<string>")
     .write.parquet(out))
    records = spark.read.parquet(out)
    splits = records.groupBy("path", "split").agg(
        F.count(F.lit(1)).alias("records"), F.bool_or(F.col("fields").isNull()).alias("damaged"),
        F.min_by("fields", "place").alias("first_fields"))
    in_file = Window.partitionBy("path")
    before = in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = (splits.select(
        "path", "split", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("before"),
        F.min_by("first_fields", "split").over(in_file).alias("header"),
        F.bool_or("damaged").over(in_file).alias("damaged"))
        .filter("NOT damaged").drop("damaged"))
    complete = F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")) == 0

    def value(column: str):
        at = F.array_position("header", column)
        return F.when((F.col("row_no") > 0) & (at > 0), F.get("fields", (at - 1).cast("int")))

    rows = (records.join(placed, ["path", "split"])
            .withColumn("row_no", F.col("before") + F.col("place"))
            .select("path", F.col("path").alias("source"), F.lit(None).cast("string").alias("member"),
                    F.lit(None).cast("string").alias("status"),
                    F.when(F.col("row_no") == 0, F.col("header")).alias("header"), "row_no",
                    complete.alias("complete"), *(value(c).alias(c) for c in LINE_COLUMNS)))
    return rows, placed.select("path").distinct()
