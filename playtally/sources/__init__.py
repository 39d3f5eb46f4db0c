"""Data sources and sinks: Parquet tables, CSV, relational databases and topics."""
