"""Operators for preparing text and vector corpora for language-model training."""
