"""Structured Streaming queries for metrics that need lower latency than the six-hour batch cycle.

Each ``start_*`` function starts a query that can be stopped at any time and resumed from its
checkpoint. Each ``stream_*`` job replays a source table through one of these queries.
"""
