"""Structured Streaming jobs.

Each job processes all data that has arrived since its last run on the same warehouse, then stops
and returns its output table. None uses a watermark, because late data must never be dropped.
"""
