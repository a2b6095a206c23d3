"""Structured Streaming jobs that keep keyed state tables current."""
