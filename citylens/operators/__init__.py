"""DataFrame -> DataFrame analytics over city records, lookups, points and requests."""
