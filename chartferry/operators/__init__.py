"""Domain-independent DataFrame operators.

Each is designed for skewed input, where a single key may account for a large share of the rows.
"""
