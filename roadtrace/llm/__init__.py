"""Operators on text, vectors and web addresses for preparing language-model training data."""
