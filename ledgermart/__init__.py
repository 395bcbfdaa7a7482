"""A star-schema warehouse for a retail bank's ledger, built and maintained with Spark."""

__version__ = "0.1.0"
