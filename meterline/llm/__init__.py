"""Preparing text corpora for language-model training: quality rules and a
quality classifier, near-duplicate, substring and line deduplication,
benchmark decontamination, secret and licence scans, source mixing and
compressed token storage."""
