"""Structured Streaming jobs that incrementally update stored tables.

Market data can arrive weeks late and must never be dropped, so no watermark is safe and Spark's
state store would have to hold the full history. These jobs are therefore stateless: each micro-batch
is merged into the affected date partitions of the stored tables and committed exactly once.
"""
