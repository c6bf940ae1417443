"""Sources and sinks: landed files in, CSV / text / Parquet out."""
