"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie. A lookup traverses the product of that trie and the terms' Levenshtein
automata: each state maps the reachable trie nodes to their minimum edit counts. States and
transitions are built lazily and cached, after which each character costs one lookup regardless of
the size of the lexicon.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# A term with this suffix is a stem: it matches any word with that exact prefix.
STEM_MARKER = "~"


class Match(NamedTuple):
    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the edit limit for `term`. Short terms must match exactly to avoid false positives."""
    if term.endswith(STEM_MARKER) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    most_edits: int = 0
    term: str = ""


@dataclass(eq=False)
class _State:
    edits: dict[_Node, int]
    match: Match | None
    after: dict[str, "_State"] = field(default_factory=dict)


class Lexicon:
    """A set of terms and stems that supports closest-match lookup by edit distance."""

    def __init__(self, terms: Iterable[str]):
        root = _Node()
        self._alphabet = set()
        for term in terms:
            path = [root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _Node()))
            path[-1].term = term
            self._alphabet.update(term.removesuffix(STEM_MARKER))
            for node in path:
                node.most_edits = max(node.most_edits, allowed_edits(term))
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(root, 0)])

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for `frontier` and the nodes reachable from it by deletions."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.most_edits + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + (key != STEM_MARKER))
                    for key, child in node.children.items()
                ]
        state_key = frozenset(min_edits.items())
        if state_key not in self._states:
            candidates = [
                Match(edits, node.term)
                for node, edits in min_edits.items()
                if node.term
            ]
            matches = [
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            ]
            self._states[state_key] = _State(
                min_edits, min(matches, key=_match_sort_key, default=None)
            )
        return self._states[state_key]

    def _step(self, state: _State, character: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + (not node.term.endswith(STEM_MARKER))))
            frontier += [
                (child, edits + (key != character))
                for key, child in node.children.items()
            ]
        state.after[character] = self._state(frontier)
        return state.after[character]

    def match(self, word: str) -> Match | None:
        """Return the closest match for `word`, or None if no term is within its edit limit."""
        state = self._start
        for character in word:
            # Characters outside the alphabet are equivalent, so they share one transition.
            key = character if character in self._alphabet else ""
            state = state.after.get(key) or self._step(state, key)
            if not state.edits:
                return None
        return state.match


def _match_sort_key(match: Match) -> tuple:
    return match.edits, match.term.endswith(STEM_MARKER), -len(match.term), match.term
