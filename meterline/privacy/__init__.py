"""Pseudonymisation of users, sessions and requests, and identity resolution."""
