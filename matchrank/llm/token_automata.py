"""Compile template markup into word-level automata that run on all texts in a batch at once."""

from __future__ import annotations

import re
from collections import defaultdict, deque
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np

from matchrank.llm import arrays

# Arc labels other than word ids: epsilon, a single-word wildcard, and a wildcard that runs up to a literal phrase.
_NOTHING, _ANY_WORD, _ANY_WORDS = -1, -2, -3

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(rb"\[\[|\]\]|\(\(|\)\)|\||<<.*?>>|" + _WORD.pattern)
_REPLACEABLE = re.compile(rb"<<\w+:(\d+)-(\d*)>>")
_CLOSING_DELIMITERS = {b"[[": b"]]", b"((": b"))"}


@dataclass(frozen=True)
class TokenAutomaton:
    """An NFA where ``arcs[state]`` lists ``(label, next state)``. Arcs lead only to higher states; the last state accepts.

    ``until[state]`` is the literal phrase that terminates an unbounded replaceable region.
    """

    arcs: list[list[tuple[int, int]]]
    until: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def compile(cls, markup: str, vocabulary: dict[bytes, int]) -> TokenAutomaton:
        """Compile a template into an automaton. Word ids come from ``vocabulary``, and new words are added in place."""
        automaton = cls([[]])
        tokens = deque(_MARKUP.findall(markup.encode().lower()))
        automaton._extend(automaton._add_sequence(0, tokens, vocabulary), _NOTHING)
        if tokens:
            raise ValueError(
                f"{tokens[0].decode()} stands outside any region in the template {markup!r}"
            )
        if {_ANY_WORD, _ANY_WORDS} & set(automaton._first_labels()):
            raise ValueError(
                f"A match of the template {markup!r} could be empty or start with a replaceable region"
            )
        return automaton

    def run(self, word_ids: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Return all matches in ``word_ids`` as ``(start, end, literal word count)`` rows. Matches never span texts.

        The NFA threads for all start positions advance together, one state at a time.
        """
        starts = np.flatnonzero(np.isin(word_ids, self._first_labels(), kind="sort"))
        pending = defaultdict(
            list, {0: [np.column_stack([starts, starts, np.zeros_like(starts)])]}
        )
        while pending:
            state = min(pending)
            threads = _select_best_threads(pending.pop(state))
            if not self.arcs[state]:
                return threads
            active_threads = threads[
                threads[:, 1]
                < text_ends[np.searchsorted(text_ends, threads[:, 0], "right")]
            ]
            for label, target in self.arcs[state]:
                if label == _NOTHING:
                    next_threads = threads
                elif label == _ANY_WORD:
                    next_threads = active_threads + (0, 1, 0)
                elif label == _ANY_WORDS:
                    next_threads = _skip_to(self.until[state], active_threads, word_ids)
                else:
                    next_threads = active_threads[
                        word_ids[active_threads[:, 1]] == label
                    ] + (0, 1, 1)
                if len(next_threads):
                    pending[target].append(next_threads)
        return np.empty((0, 3), np.int64)

    def _first_labels(self, state: int = 0) -> list[int]:
        """Return the first non-epsilon labels reachable from ``state``. The accepting state counts as ``_ANY_WORD``."""
        labels = [] if self.arcs[state] else [_ANY_WORD]
        for label, target in self.arcs[state]:
            labels += self._first_labels(target) if label == _NOTHING else [label]
        return labels

    def _extend(self, state: int, label: int) -> int:
        self.arcs[state].append((label, len(self.arcs)))
        self.arcs.append([])
        return len(self.arcs) - 1

    def _join(self, states: list[int]) -> int:
        join_state = self._extend(states[0], _NOTHING)
        for state in states[1:]:
            self.arcs[state].append((_NOTHING, join_state))
        return join_state

    def _add_sequence(
        self, state: int, tokens: deque[bytes], vocabulary: dict[bytes, int]
    ) -> int:
        """Consume ``tokens`` to the end of the current region, adding arcs from ``state``, and return the end state."""
        while tokens and tokens[0] not in (b"|", *_CLOSING_DELIMITERS.values()):
            token = tokens.popleft()
            if token in _CLOSING_DELIMITERS:
                end_states = [state] if token == b"[[" else []
                delimiter = b"|"
                while delimiter == b"|":
                    end_states.append(self._add_sequence(state, tokens, vocabulary))
                    delimiter = tokens.popleft() if tokens else b""
                if delimiter != _CLOSING_DELIMITERS[token]:
                    raise ValueError(f"A template does not close its {token.decode()}")
                state = self._join(end_states)
            elif token.startswith(b"<<"):
                state = self._add_replaceable(state, token, tokens, vocabulary)
            else:
                state = self._extend(
                    state, vocabulary.setdefault(token, len(vocabulary))
                )
        return state

    def _add_replaceable(
        self,
        state: int,
        token: bytes,
        tokens: deque[bytes],
        vocabulary: dict[bytes, int],
    ) -> int:
        bounds = _REPLACEABLE.fullmatch(token)
        if not bounds or int(bounds[1]) > int(bounds[2] or bounds[1]):
            raise ValueError(
                f"{token.decode()} is not of the form <<name:least-most>> or <<name:least->>"
            )
        chain = [state]
        for _ in range(int(bounds[2] or bounds[1])):
            chain.append(self._extend(chain[-1], _ANY_WORD))
        if bounds[2]:
            return self._join(chain[int(bounds[1]) :])
        terminator = [
            vocabulary.setdefault(word, len(vocabulary))
            for word in takewhile(_WORD.fullmatch, tokens)
        ]
        if not terminator:
            raise ValueError(
                f"{token.decode()} has no upper bound, so fixed wording must follow it"
            )
        state = self._extend(chain[-1], _NOTHING)
        self.until[state] = terminator
        return self._extend(state, _ANY_WORDS)


def _skip_to(
    terminator: list[int], threads: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Advance ``threads`` to the next occurrence of ``terminator``. A thread past its text's end consumes no more words."""
    positions = np.flatnonzero(word_ids == terminator[0])
    positions = positions[positions + len(terminator) <= len(word_ids)]
    for offset, word_id in enumerate(terminator):
        positions = positions[word_ids[positions + offset] == word_id]
    next_positions = np.append(positions, len(word_ids))[
        np.searchsorted(positions, threads[:, 1])
    ]
    return np.column_stack([threads[:, 0], next_positions, threads[:, 2]])


def _select_best_threads(incoming_threads: list[np.ndarray]) -> np.ndarray:
    """Deduplicate threads by start and current position, keeping the one that matched the most literal words."""
    if len(incoming_threads) == 1:
        return incoming_threads[0]
    threads = np.concatenate(incoming_threads)
    threads = threads[np.lexsort((-threads[:, 2], threads[:, 1], threads[:, 0]))]
    return threads[arrays.run_start_mask(threads[:, 0], threads[:, 1])]
