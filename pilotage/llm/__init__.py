"""Operators for preparing language-model training data: sharding, tokens, near duplicates, quality and search."""
