"""Structured Streaming jobs over the audit log and the message table."""
