"""What a Python worker keeps from one task to the next.

Spark uses its Python workers again for later stages. Each operator keeps one large
thing there, such as a model or the words encoded so far, and nothing of it is of use
to the next operator. So a worker holds one of them at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_held: dict[Hashable, object] = {}


def held(key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` gives, kept until a worker asks for something else."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]
