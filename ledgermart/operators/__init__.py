"""Reusable DataFrame operators for the jobs. They take column names and contain no banking logic."""
