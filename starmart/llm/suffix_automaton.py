"""Word-level suffix automaton (Blumer et al., 1985) over a set of passages, with matching statistics.

Every word has an integer position that increases along its passage. Each state stores the end position of its first
occurrence, so a single automaton can answer queries against any prefix of the reference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Words are never empty, so this sentinel prevents matches from crossing passage boundaries.
_END_OF_PASSAGE = b""


class SuffixAutomaton:
    """Suffix automaton built from `passages`, given as (start position, words) pairs sorted by position."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]) -> None:
        transitions, links, lengths, first_positions = self._states = (
            [{}],
            [-1],
            [0],
            [0],
        )
        interned_words: dict[bytes, bytes] = {}
        last = 0
        for start, words in passages:
            for position, raw_word in enumerate([*words, _END_OF_PASSAGE], start):
                word = interned_words.setdefault(raw_word, raw_word)
                state = last
                last = len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_positions.append(position)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = (
                        target
                        if lengths[target] == lengths[state] + 1
                        else self._split(state, word, target)
                    )

    def matching_statistics(self, words: Iterable[bytes], start: int) -> Iterator[int]:
        """For each word, numbered from `start`, yield the length of the longest match that also ends earlier."""
        transitions, links, lengths, first_positions = self._states
        state = length = 0
        for position, word in enumerate(words, start):
            while state >= 0 and (
                (target := transitions[state].get(word)) is None
                or first_positions[target] >= position
            ):
                state = links[state]
                length = lengths[state]
            state, length = (target, length + 1) if state >= 0 else (0, 0)
            yield length

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Clone the state `target`, move its shorter word sequences to the clone, and return the clone."""
        transitions, links, lengths, first_positions = self._states
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_positions.append(first_positions[target])
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
