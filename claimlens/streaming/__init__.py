"""Structured Streaming jobs that incrementally update claim tables, signals and alerts."""
