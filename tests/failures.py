"""Fault injection helpers for simulating table write failures."""

from contextlib import contextmanager
from unittest.mock import patch

from broadsheet.sources.folders import Folder


class SimulatedWriteError(OSError):
    """A write failure injected by a test."""


@contextmanager
def failing_write(warehouse_dir: str, table: str):
    """Fail every write to the table after its data files are written but before they are committed."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path == f"{warehouse_dir}/{table}":
            raise SimulatedWriteError(f"lost the write to {table}")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        yield
