"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix, encode."""
