"""Batch jobs that chain operators and commit the results to a catalog store."""
