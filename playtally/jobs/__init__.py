"""Batch jobs that take data locations, run operators and write tables. All are safe to rerun."""
