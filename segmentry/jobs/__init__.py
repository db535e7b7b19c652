"""Batch jobs that write their results: segmentations, table loads and incremental updates."""
