"""A word-level suffix automaton (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the passages added so far, using at most two states per word.

    Both public methods return matching statistics: for each word, the length of the longest match ending there.
    """

    def __init__(self):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def match(self, words: Iterable[Hashable]) -> list[int]:
        """Match a passage without modifying the automaton."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths

    def match_and_add(self, words: Iterable[Hashable]) -> list[int]:
        """Match and add a passage word by word, so that repeats within the passage are also detected."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        match_lengths = []
        separator = len(transitions)
        for word in (*words, separator):
            state = self._last
            new_state = len(transitions)
            link = 0
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, new_state))
                == new_state
            ):
                state = links[state]
            if state >= 0:
                link = (
                    target
                    if lengths[target] == lengths[state] + 1
                    else self._split(state, word, target)
                )
            links[new_state], self._last = link, new_state
            match_lengths.append(lengths[link])
        return match_lengths[:-1]

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` for its shorter substrings, those reached from ``state`` by ``word``, and return the clone."""
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._links.append(self._links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._links[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone
