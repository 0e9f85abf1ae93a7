"""Preparation of language-model training data: filters, deduplication, packing and scoring as Spark jobs."""
