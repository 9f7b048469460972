"""Incremental forms of the audit, bin-rate and dedupe jobs on Structured Streaming."""
