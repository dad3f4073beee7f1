"""Fault injection helpers that simulate a crash just before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from halfstar.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def _interrupt_commit(table_name: str, committed: bool) -> Iterator[None]:
    original_commit = Table._commit

    def failing_commit(table: Table, version) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if committed or not is_target:
            original_commit(table, version)
        if is_target:
            raise Stopped

    with patch.object(Table, "_commit", failing_commit):
        yield


def stopping_before_commit(table_name: str):
    """Simulate a crash after the table's data files are written but before they are committed."""
    return _interrupt_commit(table_name, committed=False)


def stopping_after_commit(table_name: str):
    """Simulate a crash after the table commit but before the job checkpoints its progress."""
    return _interrupt_commit(table_name, committed=True)
