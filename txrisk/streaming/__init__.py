"""Structured Streaming jobs over the scoring-request feed and their feature operator."""
