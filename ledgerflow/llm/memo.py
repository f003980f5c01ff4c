"""A bounded memo for work that repeats per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Results by key, computed on first use.

    Word frequencies are heavy-tailed, so most lookups hit. At most ``limit`` results are held: when half of
    them are new, the older half makes room, except for those used since. Results for keys of over
    ``LONGEST`` characters are not kept. That bounds memory and never changes a result.
    """

    LONGEST = 100

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.half = max(1, limit // 2)
        self.older = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > self.LONGEST:
                return value
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
