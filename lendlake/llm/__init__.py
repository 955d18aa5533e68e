"""Preparation of training text: filters, deduplication, extraction, scoring, packing."""
