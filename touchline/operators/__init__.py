"""Domain-agnostic DataFrame operators.

Each takes column names as parameters and handles heavily skewed keys.
"""
