"""Readers for the raw catalogue sources and for published tables."""

from reelstat.sources.raw import MissingSourceError, normalise_source, read_raw_sources

__all__ = ["MissingSourceError", "normalise_source", "read_raw_sources"]
