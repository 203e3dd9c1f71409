"""Preparing text corpora for language-model training: cleaning, de-duplicating, scoring, tokenising, packing."""
