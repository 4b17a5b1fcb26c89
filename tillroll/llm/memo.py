"""A bounded memory of results, for work that repeats within a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Maps each key to ``function(key)``, computed once; forgets everything when full."""

    def __init__(self, function: Callable[[Any], Any], size: int):
        super().__init__()
        self.function = function
        self.size = size

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value
