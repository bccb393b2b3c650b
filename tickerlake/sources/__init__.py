"""Sources and sinks: landed API responses, raw and published Parquet tables."""
