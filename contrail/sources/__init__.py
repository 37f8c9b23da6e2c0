"""Sources and sinks: landed files, the tolerant loader and Parquet table layouts."""
