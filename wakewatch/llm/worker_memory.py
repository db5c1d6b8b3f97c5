"""What a Python worker keeps between tasks: one large object at a time.

Spark reuses Python workers, so an encoder that is costly to build serves many tasks. It
must not stay on beside the work of later stages, though. Neither must memory that earlier
tasks have freed but the allocators still hold: an idle worker would keep it from the others.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)  # only some C libraries have it


def give_back() -> None:
    """Returns freed memory to the system."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def keep(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object kept under ``key``, built if another one or none is there."""
    if key not in _kept:
        forget()
        _kept[key] = build()
    return _kept[key]


def forget() -> None:
    """Lets go of the object kept and returns its memory."""
    _kept.clear()
    give_back()


def tidy(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Makes a task over batches start without what others kept, and leave nothing behind."""
    @wraps(run)
    def task(*args: Any, **options: Any) -> Iterator:
        forget()
        yield from run(*args, **options)
        give_back()
    return task
