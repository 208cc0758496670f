"""Operators for preparing text, page and embedding collections as training data."""
