"""The ingest job: landed files to one raw invoice-line table.

Every file is decoded once, then:

* loadable rows go to the raw line table with their provenance;
* files that load nothing go to the quarantine with the reason;
* each decoded source gets a profile row (rows, columns);
* sources lacking required columns are listed with the missing names.

The decoded table feeds all four outputs, so it is checkpointed in the
session's shared checkpoint folder: decoding runs once, and a lost
executor costs a re-read of that checkpoint rather than decoding its files
again.  Spark removes the checkpoint once nothing refers to it.

Outputs are overwritten as a whole, so a rerun loads each file once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketry.paths import join_path
from basketry.session import checkpoint_dir
from basketry.sources import landing
from basketry.sources.sinks import write_parquet


@dataclass(frozen=True)
class IngestOutputs:
    lines: DataFrame
    rejected: DataFrame
    profile: DataFrame
    missing: DataFrame


def run_ingest(files: DataFrame, out_dir: str) -> IngestOutputs:
    """Decodes every landed file once and writes the four ingest outputs."""
    spark = files.sparkSession
    checkpoint_dir(spark)
    decoded = landing.decode_landing_files(files).checkpoint(eager=True)
    paths = {name: join_path(out_dir, f"{name}.parquet")
             for name in ("raw_lines", "rejected_files", "dataset_profile",
                          "missing_columns")}
    write_parquet(landing.loaded_lines(decoded), paths["raw_lines"])
    write_parquet(landing.rejected_files(decoded), paths["rejected_files"])
    write_parquet(landing.dataset_profile(decoded), paths["dataset_profile"])
    write_parquet(landing.require_columns_report(decoded), paths["missing_columns"])
    return IngestOutputs(*(spark.read.parquet(paths[name]) for name in (
        "raw_lines", "rejected_files", "dataset_profile", "missing_columns")))
