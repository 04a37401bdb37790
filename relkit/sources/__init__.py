"""Table sources, declared schemas, catalog databases and scratch storage."""
