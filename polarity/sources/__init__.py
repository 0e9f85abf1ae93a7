"""Readers for the tables and folders the jobs consume, and the model store."""

from polarity.sources.tables import (
    read_lemma_dictionary,
    read_post_lines,
    read_review_files,
    read_saved_models,
    read_status_feed,
    read_stop_words,
)

__all__ = [
    "read_lemma_dictionary", "read_post_lines", "read_review_files", "read_saved_models",
    "read_status_feed", "read_stop_words",
]
