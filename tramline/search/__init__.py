"""Semantic, keyword and hybrid search over match summaries."""
