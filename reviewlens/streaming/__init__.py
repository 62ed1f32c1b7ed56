"""Structured Streaming jobs: the scoring stream and the dashboard streams over the prediction log."""
