"""Batch jobs that load the feeds, build the star schema and keep it up to date."""
