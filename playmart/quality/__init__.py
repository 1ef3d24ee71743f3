"""Data quality audits for feeds and tables, and tools for handling incomplete song metadata."""
