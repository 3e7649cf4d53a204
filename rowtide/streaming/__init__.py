"""Structured Streaming jobs.

These jobs must handle arbitrarily late changes, so their state can never be expired by a watermark.
They therefore keep state in a store's Parquet datasets rather than in executor memory. Each micro-batch
is an ordinary Spark job with the usual handling of skewed keys, and its results and state are committed
atomically. Every batch function here is idempotent: replaying a batch leaves the same data in the store.
"""
