"""Structured Streaming jobs that incrementally update the output tables.

Feed data can arrive arbitrarily late and no row may be dropped, so there are no watermarks. Per-car
state is kept in Spark's state store. Per-row state, such as deduplication history, is kept in the
Parquet tables, where each micro-batch reads only the partitions it touches.
"""
