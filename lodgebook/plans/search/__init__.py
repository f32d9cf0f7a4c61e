"""Full-text search over room descriptions and registration cards."""
