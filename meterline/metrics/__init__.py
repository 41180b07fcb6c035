"""Metrics implemented as DataFrame transformations."""
