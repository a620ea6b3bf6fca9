"""Incremental versions of the service-request jobs on Structured Streaming."""
