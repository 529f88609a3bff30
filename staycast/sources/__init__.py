"""Data sources and sinks: input tables, record feeds, result tables and scratch storage."""
