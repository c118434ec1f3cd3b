"""Migrate document collections to relational tables with Spark, and keep them in sync."""

__version__ = "0.1.0"
