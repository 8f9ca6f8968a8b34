"""Data integrity audits: constraints that file storage does not enforce, and row count reconciliation."""
