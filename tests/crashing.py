"""Fault injection helpers that simulate a process crash between a job's writes."""

import itertools
from contextlib import contextmanager
from unittest import mock

from streamtable.sources.tables import Table


class InjectedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_write(number: int):
    """Crash after the job's ``number``-th write creates its data files, but before it commits."""
    return _inject_crash(number, is_published=False)


def crash_after_write(number: int):
    """Crash immediately after the job's ``number``-th write commits."""
    return _inject_crash(number, is_published=True)


@contextmanager
def _inject_crash(number: int, is_published: bool):
    original_publish = Table._publish
    write_counter = itertools.count(1)

    def publish_or_crash(*args, **kwargs):
        should_crash = next(write_counter) == number
        if is_published or not should_crash:
            original_publish(*args, **kwargs)
        if should_crash:
            raise InjectedCrash("crash caused by the test")

    with mock.patch.object(Table, "_publish", publish_or_crash):
        yield
