"""Incremental ingest and monitoring with Structured Streaming.

``sources`` turns landing folders into streams (Parquet record files, whole
CSV export files); ``jobs`` holds the streaming jobs, each exactly-once
across restarts through its checkpoint and batch-keyed outputs.
"""

from fraudlens.streaming import jobs, sources

__all__ = ["jobs", "sources"]
