"""Batch jobs that read exports and write their results to a folder."""
