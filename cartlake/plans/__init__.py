"""The jobs that build and maintain the lake: convert, clean, join, catalog, merge and publish."""
