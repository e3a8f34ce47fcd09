"""Batch jobs that read input tables, apply operators, write outputs and log summaries."""
