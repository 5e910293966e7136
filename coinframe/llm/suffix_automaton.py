"""Suffix automaton of a set of passages that remembers each substring's earliest document."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


NOWHERE = 2**63 - 1
"""Stands for no document; no 64-bit id is larger."""


class SuffixAutomaton:
    """Recognises every substring of the passages given, in time linear in
    their length. Build with :meth:`add`, then call :meth:`finish` once."""

    def __init__(self) -> None:
        self.steps: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.first_docs: list[int] = [NOWHERE]
        self._last = 0

    def add(self, passage: Sequence[Hashable], doc: int) -> None:
        """Append a passage. Substrings never run from one passage into the next."""
        steps, links, lengths, first_docs = self.steps, self.links, self.lengths, self.first_docs
        last = 0
        for symbol in passage:
            known = steps[last].get(symbol)
            if known is not None and lengths[known] == lengths[last] + 1:
                last = known
                if doc < first_docs[last]:
                    first_docs[last] = doc
                continue
            if known is not None:
                last = self._split(last, symbol, known)
                if doc < first_docs[last]:
                    first_docs[last] = doc
                continue
            new = len(steps)
            steps.append({})
            lengths.append(lengths[last] + 1)
            first_docs.append(doc)
            links.append(0)
            state = last
            while state >= 0 and symbol not in steps[state]:
                steps[state][symbol] = new
                state = links[state]
            if state >= 0:
                target = steps[state][symbol]
                links[new] = target if lengths[target] == lengths[state] + 1 else self._split(state, symbol, target)
            last = new

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """Give the shorter substrings of ``target`` a state of their own."""
        steps, links = self.steps, self.links
        copy = len(steps)
        steps.append(dict(steps[target]))
        self.lengths.append(self.lengths[state] + 1)
        links.append(links[target])
        self.first_docs.append(NOWHERE)
        links[target] = copy
        while state >= 0 and steps[state].get(symbol) == target:
            steps[state][symbol] = copy
            state = links[state]
        return copy

    def finish(self) -> None:
        """Hand each state's earliest document to its suffixes."""
        first_docs, links = self.first_docs, self.links
        for state in sorted(range(1, len(links)), key=self.lengths.__getitem__, reverse=True):
            if first_docs[state] < first_docs[links[state]]:
                first_docs[links[state]] = first_docs[state]

    def earliest(self, passage: Iterable[Hashable], length: int) -> list[int]:
        """For each position of a passage, the earliest document that holds the
        ``length`` symbols ending there; ``NOWHERE`` where none does."""
        steps, links, lengths, first_docs = self.steps, self.links, self.lengths, self.first_docs
        state, matched, found = 0, 0, []
        for symbol in passage:
            while state and symbol not in steps[state]:
                state = links[state]
                matched = lengths[state]
            if symbol in steps[state]:
                state = steps[state][symbol]
                matched += 1
            while lengths[links[state]] >= length if state else False:
                state = links[state]
                matched = lengths[state]
            found.append(first_docs[state] if matched >= length else NOWHERE)
        return found
