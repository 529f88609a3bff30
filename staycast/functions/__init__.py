"""Column expressions: geohashes, JSON documents, dates and distances."""
