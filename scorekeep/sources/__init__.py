"""Data sources and sinks: input files, catalog tables and exports."""
