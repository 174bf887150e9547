"""Incremental versions of the reports and jobs on Structured Streaming."""
