"""Structured Streaming jobs over the message feed.

Every job reads the feed with its declared schema (never inferred), keeps its
progress in a checkpoint folder so that a restart resumes where it stopped,
and writes to a sink with exactly-once output: the Parquet file sink for
append-only results, and an idempotent per-batch changelog for results that
are updated in place (see :mod:`polarity.streaming.sinks`).
"""
