"""Preparation of text corpora for training language models: quality rules and
scores, duplicate removal, decontamination, licence scans, token files,
packing and web archives. Nothing outside this package imports it."""
