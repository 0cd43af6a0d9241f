"""Data sources and sinks: schemas, files, stored tables and message feeds."""
