"""A football data warehouse on Spark: bronze, silver and gold layers with quality gates."""

__version__ = "0.1.0"
