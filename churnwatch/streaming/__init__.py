"""Structured Streaming jobs: incremental ticket summaries, window metrics and scoring."""
