"""A suffix automaton of several word sequences, for longest matches in a stream of words."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of words that occurs in one of the sequences.

    States, suffix links and lengths follow the standard online construction; each
    further sequence restarts at the root. Memory is linear in the words added.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the runs that end at ``at`` + word a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:  # an earlier sequence has this run
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                target = self.next[at][word]
                self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
            last = new

    def matches(self, words: Sequence[int]) -> Iterable[tuple[int, int]]:
        """After each word: the state, and the length of the longest run ending there that occurs."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def shortened(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state
