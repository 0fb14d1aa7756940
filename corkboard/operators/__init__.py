"""Reusable DataFrame operators: decoding, cleaning, and skew-tolerant joins, ranking and graph algorithms."""
