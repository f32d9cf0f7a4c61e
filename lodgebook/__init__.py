"""Analytics over guest registrations, rooms and stays, built on Spark DataFrames."""

__version__ = "0.2.0"
