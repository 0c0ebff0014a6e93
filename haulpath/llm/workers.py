"""Memory of Python workers, which outlive their tasks and serve one job after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa

#: Rows of texts that are Python objects at a time.
PART = 500

_KEPT: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """What `make` gives, kept for later tasks of this worker that ask for `name`.

    What it kept under other names is let go, or the caches of jobs that have
    ended would add up."""
    if name not in _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()
        _KEPT[name] = make()
    return _KEPT[name]


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, `PART` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART):
            yield batch.slice(at, PART)
