"""Structured Streaming jobs that update tables incrementally.

The jobs accept arbitrarily late records, so none uses a watermark. Each batch is reduced to one
row per key and merged into only the affected table partitions. If a key can move between
partitions, Spark's state store tracks them to avoid a full table scan. All writes are idempotent,
so a batch replayed after a failure is not double-counted.
"""
