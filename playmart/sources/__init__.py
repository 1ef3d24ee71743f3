"""Readers for the JSON feeds and for folders of Parquet input."""
