"""Training-data operators: scoring, filtering, deduplication and encoding of text corpora."""
