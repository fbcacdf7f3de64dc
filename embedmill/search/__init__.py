"""Exact and approximate nearest-neighbor search, and the evaluations built on it."""
