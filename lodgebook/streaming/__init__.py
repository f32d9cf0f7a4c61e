"""Structured Streaming jobs.

Each job is a class that defines its tables under one base path and updates them through `writer(stream)`.
Corrections can arrive years late in this domain, so the jobs use no watermarks and never drop late data.
"""
