"""Fault injection for simulating a job crash at a specific table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from intakeboard.sources.tables import StoredTable


class Stopped(Exception):
    pass


@contextmanager
def stopping_before_write(table: str, skip: int = 0) -> Iterator[None]:
    """Allow the first `skip` writes to the table, then raise Stopped instead of writing."""
    original_write = StoredTable._write
    write_counter = count()

    def write_or_fail(self, *args):
        if self.path.endswith(table) and next(write_counter) >= skip:
            raise Stopped(table)
        return original_write(self, *args)

    with patch.object(StoredTable, "_write", write_or_fail):
        yield
