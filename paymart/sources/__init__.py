"""Readers and writers of the payments tables: Parquet tables, JDBC replicas and CSV chunks."""
