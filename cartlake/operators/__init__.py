"""Reusable, source-agnostic DataFrame operators for building jobs."""
