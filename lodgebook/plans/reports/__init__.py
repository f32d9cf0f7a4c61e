"""Reports on arrivals, spending, guests, services and data quality."""
