"""Batch jobs that populate and maintain the warehouse tables."""
