"""Relational building blocks: counts, ratios, labels, ranking and evaluation."""
