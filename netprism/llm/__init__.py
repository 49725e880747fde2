"""Training-data operators: scoring, deduplication, search, tokenising and filtering of text corpora."""
