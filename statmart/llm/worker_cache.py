"""One large object that a Python worker keeps between its tasks.

Workers outlive the stage that filled their cache. Operators that need memory
of their own drop it first, so a worker never holds two such objects.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def keep(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object kept under ``key``; anything else kept is dropped before it is built."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def drop() -> None:
    _KEPT.clear()
