"""Structured Streaming jobs and the merge-on-read table they write."""
