"""Structured Streaming jobs that keep a target up to date between batch runs."""
