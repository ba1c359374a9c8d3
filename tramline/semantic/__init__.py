"""Semantic layer: named metrics, dimensions, facts and filters, and the queries built on them."""
