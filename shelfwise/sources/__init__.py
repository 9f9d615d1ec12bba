"""Sources and sinks: Parquet tables, CSV feeds, CSV/JSON exports, table versions."""
