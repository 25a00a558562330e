"""Structured Streaming jobs.

Each job reads the files that have arrived since its last run with the same ``output_dir``, updates its tables and
returns the cumulative result. Results do not depend on batch sizes, arrival order or restarts.
"""
