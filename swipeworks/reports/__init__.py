"""Queries and reports implemented as DataFrame transformations."""
