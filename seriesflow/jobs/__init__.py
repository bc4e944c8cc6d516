"""Batch jobs that read from storage, write their outputs and report the results."""
