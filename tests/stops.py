"""Fault injection helpers that simulate a job being killed at a chosen step."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


@contextmanager
def stopped_at(owner: object, function: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``function`` to fail after ``after_calls`` calls and assert that the block raises."""
    call_counter = itertools.count()
    original = getattr(owner, function)

    def call_or_fail(*args, **kwargs):
        return (original if next(call_counter) < after_calls else stop)(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(owner, function, call_or_fail)
        yield
