"""Domain-agnostic DataFrame operators.

All are designed to handle data skew, where a single key may account for a large share of the rows.
"""
