"""Preparing text corpora for training language models: deduplication,
sharding, personal-data and secret scans, benchmark decontamination,
fingerprints, quality and language models, tokenization."""
