"""A word-level generalised suffix automaton that finds passages from test items in a single pass over a text."""

import math
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field

ROOT = 0


@dataclass
class MatchResult:
    """Matches in a text: disjoint ``spans`` of word positions, the matched ``items``, and the longest match length."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set = field(default_factory=set)
    longest: int = 0

    def add_span(self, start: int, stop: int) -> None:
        """Add a span, merging it with overlapping or adjacent spans. ``stop`` must not decrease between calls."""
        while self.spans and start <= self.spans[-1][1]:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, stop))


class SuffixAutomaton:
    """Automaton that accepts every word n-gram of any item, using at most two states per word.

    A state represents an n-gram of ``length`` words, plus its suffixes that are longer than the n-gram of its
    suffix ``link``. Each item has a minimum match length, in consecutive words. ``marks`` maps the states that
    hold n-grams of exactly that length to the items containing them.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[Hashable], int]]):
        """Build the automaton from ``(item_id, words, min_length)`` tuples."""
        self.steps = [{}]
        self.link = [ROOT]
        self.length = [0]
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        self.marks: dict[int, list[tuple[int, Hashable]]] = {}
        for item_id, words, min_length in items:
            state, mark = ROOT, (min_length, item_id)
            for position, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.length[self.link[state]] >= min_length:
                    state = self.link[state]
                if (
                    position >= min_length
                    and mark not in self.marks.setdefault(state, [])[-1:]
                ):
                    self.marks[state].append(mark)

        self.lowest_limit = [math.inf] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            min_lengths = [min_length for min_length, _ in self.marks.get(state, ())]
            self.lowest_limit[state] = min(
                [self.lowest_limit[self.link[state]], *min_lengths]
            )

    def _new_state(self, length: int, link: int, transitions: dict) -> int:
        self.steps.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _solid_step(self, state: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        self.link[target] = clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.steps[target])
        )
        while self.steps[state].get(word) == target:
            self.steps[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self.steps[state]:
            return self._solid_step(state, word)
        new_state = self._new_state(self.length[state] + 1, ROOT, {})
        while word not in self.steps[state]:
            self.steps[state][word] = new_state
            if state == ROOT:
                return new_state
            state = self.link[state]
        self.link[new_state] = self._solid_step(state, word)
        return new_state

    def match(self, words: Iterable[Hashable]) -> MatchResult:
        """Scan a text for matches, tracking the longest item n-gram that ends at each word."""
        transitions = self.steps
        link = self.link
        length = self.length
        min_lengths = self.lowest_limit
        matches, span_lengths = MatchResult(), {}
        state = match_length = 0
        for position, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if state := transitions[state].get(word, ROOT):
                match_length += 1
                if match_length >= min_lengths[state]:
                    if (state, match_length) not in span_lengths:
                        span_lengths[state, match_length] = self._collect(
                            state, match_length, matches
                        )
                    matches.add_span(
                        position - span_lengths[state, match_length], position
                    )
        return matches

    def _collect(self, state: int, match_length: int, matches: MatchResult) -> int:
        """Record the items whose minimum length the current match meets, and return the largest such minimum."""
        matches.longest, span_length = max(matches.longest, match_length), 0
        while match_length >= self.lowest_limit[state]:
            for min_length, item_id in self.marks.get(state, ()):
                if min_length <= match_length:
                    matches.items.add(item_id)
                    span_length = max(span_length, min_length)
            state = self.link[state]
        return span_length
