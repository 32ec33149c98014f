"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every contiguous word sequence in a set of passages, using fewer than two states per word."""

    def __init__(self, passages: Iterable[tuple[int, list[bytes]]]):
        """Build the automaton from ``(doc_id, words)`` pairs sorted by ascending id.

        All substrings of a state have the same end positions, so they first occur in the same document.
        """
        self._edges: list[dict[bytes | None, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_doc = [0]
        interned_words: dict[bytes, bytes] = {}
        last = 0
        for doc_id, words in passages:
            for word in words:
                last = self._extend(last, interned_words.setdefault(word, word), doc_id)
            # None is a separator that equals no word, so matches cannot cross passage boundaries.
            last = self._extend(last, None, doc_id)

    def _add_state(self, edges: dict, link: int, length: int, first_doc: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        self._first_doc.append(first_doc)
        return len(self._edges) - 1

    def _extend(self, state: int, word: bytes | None, doc_id: int) -> int:
        edges = self._edges
        link = self._link
        length = self._length
        new_state = self._add_state({}, 0, length[state] + 1, doc_id)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = link[state]
        if state < 0:
            return new_state
        target = edges[state][word]
        if length[target] == length[state] + 1:
            link[new_state] = target
            return new_state
        clone = self._add_state(
            edges[target].copy(),
            link[target],
            length[state] + 1,
            self._first_doc[target],
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        link[target] = link[new_state] = clone
        return new_state

    def matching_statistics(self, words: Iterable[bytes], before: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with an id below ``before``."""
        edges = self._edges
        link = self._link
        length = self._length
        first_doc = self._first_doc
        state = match_length = 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_doc[target] < before:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length
