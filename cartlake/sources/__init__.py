"""Data sources and sinks: source tables, landing files, lake zones and the catalog."""
