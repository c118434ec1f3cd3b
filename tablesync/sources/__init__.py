"""Readers and writers: documents, Parquet targets, CSV dumps, JSON history, JDBC, archives."""
