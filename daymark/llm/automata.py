"""Learn probabilistic automata from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994).

Each state tracks per-character counts to learn prefixes and alphabets. All alphanumeric characters share one
transition, so random substrings do not split the examples into branches with too few samples to compare.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from daymark.llm.batches import lengths_to_offsets

_END = 0
_STEP_BATCH_SIZE = 4096
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_CHAR_CLASS_TABLE = bytes.maketrans(_ALPHANUMERIC, b"a" * len(_ALPHANUMERIC))


class _State:
    """An automaton state: the characters observed after a prefix, and the next state for each character class."""

    def __init__(self) -> None:
        self.seen = bytearray()
        self.children: dict[int, _State] = {}
        self._counted, self._shares = 0, None

    def shares(self) -> np.ndarray:
        """Return the relative frequency of each character."""
        if self._counted != len(self.seen):
            self._counted = len(self.seen)
            self._shares = (
                np.bincount(np.array(self.seen), minlength=256) / self._counted
            )
        return self._shares


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for byte in example.encode():
            state.seen.append(byte)
            if (symbol := _CHAR_CLASS_TABLE[byte]) not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.seen.append(_END)
    return root


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check whether two states and their matching descendants have frequencies within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, candidate)]
    while pairs:
        left, right = pairs.pop()
        bound = scale * (len(left.seen) ** -0.5 + len(right.seen) ** -0.5)
        if bound < 1:
            if np.abs(left.shares() - right.shares()).max() > bound:
                return False
            pairs += [
                (left.children[symbol], right.children[symbol])
                for symbol in left.children.keys() & right.children
            ]
    return True


def _merge_subtree(target_root: _State, source_root: _State) -> None:
    pairs = [(target_root, source_root)]
    while pairs:
        target, source = pairs.pop()
        target.seen += source.seen
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Merge each frontier state, most observed first, into the closest compatible retained state, or retain it."""
    retained = [root]
    while frontier := [
        (state, *edge)
        for state in retained
        for edge in state.children.items()
        if edge[1] not in retained
    ]:
        parent, symbol, candidate = max(frontier, key=lambda entry: len(entry[2].seen))
        if compatible := [
            state
            for state in retained
            if _are_compatible(state, candidate, significance)
        ]:
            parent.children[symbol] = min(
                compatible,
                key=lambda state: np.abs(state.shares() - candidate.shares()).sum(),
            )
            _merge_subtree(parent.children[symbol], candidate)
        else:
            retained.append(candidate)
    return retained


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smooth each state's probabilities toward the global prior, choosing the weight by leave-one-out likelihood."""
    prior_counts = counts.sum(axis=0) + 0.1
    weights = np.logspace(0, 4, 9)[:, None, None]
    smoothed = counts + weights * prior_counts / prior_counts.sum()
    totals = smoothed.sum(axis=2, keepdims=True)
    loo_log_likelihoods = (
        counts * np.log((smoothed - (counts > 0)) / (totals - 1))
    ).sum(axis=2)
    return (smoothed / totals)[
        loo_log_likelihoods.argmax(axis=0), np.arange(len(counts))
    ]


class Automata:
    """One automaton per named format, stored in a shared transition table.

    A character with no transition leaves the state unchanged, so it incurs a large penalty, but only once.
    """

    def __init__(
        self, examples: Mapping[str, Sequence[str]], significance: float = 0.01
    ) -> None:
        self.formats, self.sizes, transitions, probs = list(examples), [], [], []
        for name in self.formats:
            states = _merge_states(_build_prefix_tree(examples[name]), significance)
            state_ids = {
                state: len(transitions) + index for index, state in enumerate(states)
            }
            probs += list(
                _smooth_probabilities(
                    np.array(
                        [state.shares() * len(state.seen) for state in states]
                    ).round()
                )
            )
            transitions += [
                [
                    state_ids[state.children.get(symbol, state)]
                    for symbol in _CHAR_CLASS_TABLE
                ]
                for state in states
            ]
            self.sizes.append(len(states))
        self._moves = np.array(transitions, np.int32)
        self._log_odds = np.log(probs)

    def log_likelihoods(self, candidates: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood of each candidate (rows) under each format (columns)."""
        encoded = [candidate.encode() + bytes([_END]) for candidate in candidates]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = lengths_to_offsets([len(entry) for entry in encoded])
        totals, active_rows, step = (
            np.zeros((len(encoded), len(self.formats))),
            np.arange(len(encoded)),
            0,
        )
        states = np.tile(lengths_to_offsets(self.sizes)[:-1], (len(encoded), 1))
        while len(active_rows) and step < _STEP_BATCH_SIZE:
            characters = data[offsets[active_rows] + step, None]
            totals[active_rows] += self._log_odds[states, characters]
            step += 1
            has_next = offsets[active_rows] + step < offsets[active_rows + 1]
            active_rows = active_rows[has_next]
            states = self._moves[states, characters][has_next]
        for row, row_states in zip(active_rows, states):
            totals[row] += [
                self._walk(state, encoded[row][step:]) for state in row_states.tolist()
            ]
        return totals

    def _walk(self, state: int, characters: bytes) -> float:
        """Return the log-likelihood of a long candidate's suffix. A plain loop is faster than NumPy for one row."""
        total = 0.0
        transitions = memoryview(self._moves)
        log_probs = memoryview(self._log_odds)
        for character in characters:
            total += log_probs[state, character]
            state = transitions[state, character]
        return total
