"""Predefined queries that run the library's jobs for the storage service's autumn 2021 migration.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the exported
collections, the tables written by earlier loads (``stored_*``) and their ledger. It is treated as read-only;
queries write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with an independent reference implementation in DuckDB SQL.
"""
