"""Data sources and sinks: input tables, CSV, the data lake, uploads and synthetic data."""
