"""Data sources and sinks: feed exports, catalog tables and scratch storage."""
