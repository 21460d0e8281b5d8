"""Structured Streaming jobs: enriched appends, running counts, hourly windows, upserts."""
