"""Parquet tables with declared schemas and constraints, published one layer at a time."""
