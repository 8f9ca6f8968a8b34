"""Publishing and readership reports."""
