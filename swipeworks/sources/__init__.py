"""Readers and writers for extracts, CSV exports, JSON Lines, stored tables and scratch space."""
