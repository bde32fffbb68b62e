"""Readers for feed tables, watchlists and topic streams."""
