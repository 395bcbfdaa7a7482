"""Load plans: the star schema and its full and incremental load jobs."""
