"""Readers and writers for claim data sources and sinks."""
