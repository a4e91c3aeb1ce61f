"""Operators that clean, score, deduplicate and mix text corpora for language-model training."""
