"""Fault injection for simulating a machine failure partway through a job."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


def inject_failure(
    target: object, method: str, call: int, after_call: bool = False
) -> AbstractContextManager:
    """Return a context manager that patches a method to raise ``InjectedFailure`` on call number ``call``.

    Calls are numbered from 1. The failure replaces that call, or follows it if ``after_call`` is true.
    """
    original = getattr(target, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise InjectedFailure

    return mock.patch.object(target, method, wrapper)
