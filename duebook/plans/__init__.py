"""Batch jobs that read the feeds and write tables: the daily run, file loads, incremental updates and snapshots."""
