"""Structured Streaming versions of ingestion, serving and monitoring.

Each function takes streaming DataFrames from any source and returns a :class:`~barloom.streaming.job.StreamJob`.
None sets a watermark, so corrections and retries are handled however late they arrive. State is stored in RocksDB.
"""
