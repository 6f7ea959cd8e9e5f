"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import functools

import pyarrow as pa

# Groups of fewer bytes leave too little behind to be worth a call.
LARGE_GROUP = 8 << 20


def give_back() -> None:
    """Return unused memory to the system, which a worker would otherwise hold for as long as it lives."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task):
    """A task over Arrow batches that returns its memory when it ends."""

    @functools.wraps(task)
    def run(batches):
        try:
            yield from task(batches)
        finally:
            give_back()

    return run


def _run_group(task, *groups):
    try:
        return task(*groups)
    finally:
        if sum(g.nbytes for g in groups) > LARGE_GROUP:
            give_back()


def frugal_group(task):
    """The same for a function of one group of rows."""
    return lambda group: _run_group(task, group)


def frugal_pair(task):
    """The same for a function of two groups of rows."""
    return lambda left, right: _run_group(task, left, right)
