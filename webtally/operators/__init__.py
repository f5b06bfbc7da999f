"""Reusable DataFrame operators: cleaning, ranking, latest-per-key, HTML extraction."""
