"""Composed loads: batch fact, incremental refresh, date rebuilds and log backfill."""
