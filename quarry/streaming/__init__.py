"""Structured Streaming runners, idempotent micro-batch sinks and batch logs."""
