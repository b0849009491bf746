"""Sources and sinks: input tables, raw JSON directories, Parquet tables and alert publishers."""
