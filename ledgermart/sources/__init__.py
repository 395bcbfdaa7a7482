"""Data sources and sinks: the bank's source tables, stored tables, scratch space and exports."""
