"""A generalised suffix automaton that matches any substring of a small set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), restarting at the root per sequence."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_id, end)))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, position in prefixes:
            while state != _ROOT:
                self._ends[state].append(position)
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Scan ``tokens`` in linear time for end positions of matches of at least ``min_length``.

        Yields the number of tokens read, the state, and the length of the longest match.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[_ROOT]
        state = _ROOT
        length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence index, end position) to the length of the longest matching suffix."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target state if necessary.
        """
        target = self._moves[state][token]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], max_length
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
