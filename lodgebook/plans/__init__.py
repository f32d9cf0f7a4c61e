"""Batch jobs and reports.

Each module defines DataFrame transformations. Its `run_<name>(spark, data_dir)` entry points apply
them to the tables in a data directory. Those that write output use a scratch directory.
"""
