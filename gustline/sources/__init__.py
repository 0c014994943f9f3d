"""Data sources and sinks: input tables, CSV and JSON files, stores and checkpoints."""
