"""Data sources and sinks: source tables, the landing folder and the warehouse."""
