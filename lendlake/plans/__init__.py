"""Runnable jobs: each takes (spark, path to a library folder) plus keyword
parameters and returns the job's DataFrame."""
