"""Readers and parsers for the three log formats and for storage notifications."""
