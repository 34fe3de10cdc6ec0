"""Operators: cleaning, deduplication, row numbering, sampling and data quality."""
