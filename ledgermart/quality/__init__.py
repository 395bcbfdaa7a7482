"""Data quality: source checks and profiles before a load, reconciliation after it."""
