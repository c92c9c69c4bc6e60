"""Readers, writers and table stores: Parquet by default, any Spark data source by name."""
