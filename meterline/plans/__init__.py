"""Batch jobs: each reads logs, runs the transformations and writes tables."""
