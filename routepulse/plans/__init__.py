"""Batch jobs that read tables, apply transforms and write the results."""
