"""I/O for source exports, the source database, tables and scratch storage."""
