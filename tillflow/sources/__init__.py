"""Data sources and storage: topics, archives and data lake tables."""
