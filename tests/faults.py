"""Fault injection helpers for failing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from ringtally.sources.files import Folder


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at_record(number: int, after_writing: bool = False):
    """Inject a failure on the ``number``-th attempt to commit a table version or log record."""
    original_create_json = Folder.create_json
    attempts = count(1)

    def failing_create_json(folder, name, content):
        should_fail = next(attempts) == number
        if after_writing or not should_fail:
            original_create_json(folder, name, content)
        if should_fail:
            raise SimulatedFailure

    with patch.object(Folder, "create_json", failing_create_json):
        yield
