"""Continuous ingest of files as they land.

A stream of landed files (a binary-file stream of the landing folder, or
a stream of Parquet tables in the landing layout) is decoded batch by
batch: loadable rows are appended to the raw line table and rejected
files to the quarantine, each under a folder named by the batch id.  The
file source records which files it has handed out in the checkpoint, so
after a restart every file is still loaded exactly once.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.paths import join_path
from basketry.sources import landing

LANDING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def read_landing_table_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landing_folder_stream(spark: SparkSession, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder``, oldest modification time first."""
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landing.from_binary_files(reader.load(folder))


class LandingHandler:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        decoded = landing.decode_landing_files(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (landing.loaded_lines(decoded).write.mode("overwrite")
             .parquet(join_path(self.root, "raw_lines", f"batch_id={batch_id}")))
            (landing.rejected_files(decoded).write.mode("overwrite")
             .parquet(join_path(self.root, "rejected_files", f"batch_id={batch_id}")))
        finally:
            decoded.unpersist()


def start_landing_ingest(files: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    writer = (files.writeStream.foreachBatch(LandingHandler(root))
              .option("checkpointLocation", join_path(root, "_checkpoints", "landing")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(join_path(root, "raw_lines")).drop("batch_id")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(join_path(root, "rejected_files")).drop("batch_id")
