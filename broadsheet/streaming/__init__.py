"""Structured Streaming ingestion from file sources.

Duplicate and late rows can arrive weeks later and must still be handled, so these streams use no
event-time watermark. Processed records are tracked in tables instead of Spark's state store, where
state would grow unbounded. Every batch handler is idempotent, so restarts are safe.
"""
