"""Structured Streaming loads: feed files applied as they land, exactly once."""
