"""Training-data operators: search, packing, filtering, deduplication and scoring of text corpora."""
