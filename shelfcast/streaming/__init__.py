"""Structured Streaming jobs over the report feed and the forecast requests."""
