"""Predictive models of account activity. Features are Spark aggregates, and scores are column expressions."""
