"""Incremental versions of monthly jobs on Structured Streaming."""
