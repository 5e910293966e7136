"""K-way merge with a tree of losers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any


def merge_sorted(runs: Iterable[Iterable[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Merge sorted runs into one order; equal items keep the order of their runs.

    Inner nodes hold the loser of the match between their subtrees, so each
    item costs one match per level, from its leaf to the root.
    """
    sources = [iter(run) for run in runs]
    if not sources:
        return
    # Entries sort by (exhausted, key, run); an exhausted run loses every match.
    items: list[Any] = [None] * len(sources)

    def entry(run: int) -> tuple[Any, ...]:
        for items[run] in sources[run]:
            return (0, key(items[run]), run)
        return (1, (), run)

    def winner(node: int) -> tuple[Any, ...]:
        if node >= len(sources):
            return entry(node - len(sources))
        left, right = winner(2 * node), winner(2 * node + 1)
        losers[node] = max(left, right)
        return min(left, right)

    losers: list[Any] = [None] * len(sources)
    best = winner(1) if len(sources) > 1 else entry(0)
    while not best[0]:
        run = best[2]
        yield items[run]
        best = entry(run)
        node = (run + len(sources)) // 2
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2
