"""Structured Streaming jobs for ingestion and selected aggregations.

Data can arrive out of order and years late, and no row may be dropped, so the jobs do not use watermarks.
Each job checkpoints its progress and writes idempotently, so a restart causes no data loss or duplicates.
"""
