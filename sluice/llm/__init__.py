"""Operators that clean, score and encode text corpora for language-model training."""
