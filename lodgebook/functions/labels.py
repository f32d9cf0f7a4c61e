"""Normalize short labels entered manually by staff."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy(text: Column | str) -> Column:
    """Trim spaces and lowercase the text. Return null if the result is empty."""
    return F.when(F.trim(text) != "", F.lower(F.trim(text)))


def normalize_service_names(services: Column | str = "services") -> Column:
    """Normalize and deduplicate a registration's service names, dropping null and empty values."""
    return F.array_distinct(F.array_compact(F.transform(services, tidy)))
