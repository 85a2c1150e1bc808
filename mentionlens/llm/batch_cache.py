"""A worker's memory of computed results, in bounded space."""

from __future__ import annotations

from collections.abc import Callable, Sequence


class BatchCache:
    """Keeps what ``compute`` gives for keys, asking it for all keys of a call that it lacks at once.

    Beyond ``entries`` results it starts anew, so it holds no more than that and one call's keys.
    """

    def __init__(self, compute: Callable[[list], Sequence], entries: int = 600_000):
        self.compute, self.entries, self.known = compute, entries, {}

    def results(self, keys: list) -> map:
        if len(self.known) > self.entries:
            self.known.clear()
        if missing := list(set(keys).difference(self.known)):
            self.known.update(zip(missing, self.compute(missing)))
        return map(self.known.__getitem__, keys)
