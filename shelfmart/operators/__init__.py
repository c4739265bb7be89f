"""DataFrame-to-DataFrame operators of the warehouse, lookups, quality and models."""
