"""Data sources and sinks: landed tables, feed documents, the store and scratch space."""
