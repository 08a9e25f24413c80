"""Preparation of text corpora for training language models: filtering,
deduplication, mixing, packing, scoring and search over document tables."""
