"""Structured Streaming jobs: Silver merges over landing runs, and the feed lane."""
