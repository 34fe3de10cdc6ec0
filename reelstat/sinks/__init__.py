"""Sinks: versioned publishing of the clean tables and small file operations."""
