"""Structured Streaming jobs over rating events arriving as files."""

from reelstat.streaming.ratings import RatingStreamSink, read_rating_stream, run_rating_stream

__all__ = ["RatingStreamSink", "read_rating_stream", "run_rating_stream"]
