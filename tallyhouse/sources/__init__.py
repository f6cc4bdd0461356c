"""Data sources and sinks: delivery folders, the archive, Parquet tables and JDBC."""
