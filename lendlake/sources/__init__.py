"""Readers and writers for library tables, CSV uploads and snapshots."""
