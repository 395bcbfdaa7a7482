"""The numpy routines that tasks run on one bounded batch of texts."""
