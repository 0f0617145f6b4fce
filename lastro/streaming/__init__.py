"""Structured Streaming jobs.

Each job ingests the files that have arrived since its last run with the same `output_dir`, updates its output
tables and stops. None uses a watermark, as that would drop rows depending on arrival order.
"""
