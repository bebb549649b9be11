"""Preparing text corpora for language-model training: archives, filters, duplicates, mixing and scoring."""
