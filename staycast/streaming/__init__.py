"""Structured Streaming jobs.

Each ``start_*`` function returns a running query. The corresponding job processes all available
input and returns the query's stored output. Given a trigger ``interval``, such as "10 seconds",
it keeps polling for new input until the query is stopped.
"""
