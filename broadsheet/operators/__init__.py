"""Domain-independent DataFrame operators: merges, surrogate keys, window scans and graph algorithms."""
