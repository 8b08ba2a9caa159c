"""Structured Streaming jobs over the audit log."""
