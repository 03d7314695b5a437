"""Operators for preparing language-model training data from a ``documents`` table."""
