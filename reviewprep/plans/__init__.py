"""Batch jobs for review data, built from the operators and sources."""
