"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns may use ASCII literals, classes, ``.``, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``. They
match the bytes of UTF-8 text, so a negated class matches each byte of a multi-byte character separately.
"""

from __future__ import annotations

import functools
import re
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Delimits texts that are scanned together. This byte never occurs in valid UTF-8, and no pattern matches it.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
MAX_STATES = 60_000

_LANE_BYTES = 256
_TOKEN = re.compile(
    r"\(\?i?:|\[\^?(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|\\x[0-9A-Fa-f]{2}|\\.|.",
    re.DOTALL,
)
_NON_CHARACTER_TOKEN = re.compile(r"[?*+^$\[]|\{\d.*|\\[bBAZ0-9]")
_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Repeat(NamedTuple):
    """A byte set or list of alternatives, repeated ``least`` to ``most`` times (unbounded if ``most`` is None)."""

    item: frozenset[int] | list[list[_Repeat]]
    least: int = 1
    most: int | None = 1


@functools.cache
def _matching_bytes(atom: str, ignore_case: bool) -> frozenset[int]:
    if _NON_CHARACTER_TOKEN.fullmatch(atom) or not atom.isascii():
        raise ValueError(f"An automaton cannot match {atom!r} here")
    matcher = re.compile(atom.encode(), re.IGNORECASE if ignore_case else 0)
    return frozenset(
        byte for byte in range(SEPARATOR) if matcher.fullmatch(bytes([byte]))
    )


def _parse_quantifier(token: str) -> tuple[int, int | None] | None:
    if match := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", token):
        min_count, comma, max_count = match.groups()
        return int(min_count), (
            None if comma and not max_count else int(max_count or min_count)
        )
    return _QUANTIFIERS.get(token)


def _parse_alternatives(tokens: deque[str], ignore_case: bool) -> list[list[_Repeat]]:
    """Parse a group's alternatives, consuming tokens through its closing parenthesis."""
    branches: list[list[_Repeat]] = [[]]
    while tokens:
        token = tokens.popleft()
        if token == ")":
            return branches
        if token == "|":
            branches.append([])
            continue
        opens_group = token.startswith("(")
        item = (
            _parse_alternatives(tokens, ignore_case or token == "(?i:")
            if opens_group
            else _matching_bytes(token, ignore_case)
        )
        branches[-1].append(
            _Repeat(item, *_parse_quantifier(tokens.popleft()))
            if tokens and _parse_quantifier(tokens[0])
            else _Repeat(item)
        )
    raise ValueError("A bracket is never closed")


def _parse(pattern: str) -> list[list[_Repeat]]:
    tokens = deque([*_TOKEN.findall(pattern), ")"])
    branches = _parse_alternatives(tokens, ignore_case=False)
    if tokens:
        raise ValueError("A bracket is never opened")
    return branches


class _Nfa:
    """An NFA built with Thompson's construction. All patterns start in state 0."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]

    def _state_after(self, *sources: int) -> int:
        for source in sources:
            self.skips[source].append(len(self.moves))
        self.moves.append([])
        self.skips.append([])
        return len(self.moves) - 1

    def add(self, item: frozenset[int] | list[list[_Repeat]], state: int) -> int:
        """Add the states that match ``item`` starting from ``state``, and return the end state."""
        if isinstance(item, frozenset):
            self.moves[state].append((item, end := self._state_after()))
            return end
        branches = (branch[::-1] if self.backwards else branch for branch in item)
        return self._state_after(
            *(functools.reduce(self._add_repeat, branch, state) for branch in branches)
        )

    def _add_repeat(self, state: int, repeat: _Repeat) -> int:
        for _ in range(repeat.least):
            state = self.add(repeat.item, state)
        if repeat.most is None:
            loop = self._state_after(state)
            self.skips[self.add(repeat.item, loop)].append(loop)
            return self._state_after(loop)
        for _ in range(repeat.most - repeat.least):
            state = self._state_after(state, self.add(repeat.item, state))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


def _nfa_to_dfa(
    nfa: _Nfa, final_states: Sequence[int], anywhere: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction, using one representative per byte equivalence class."""
    byte_sets = list({allowed for moves in nfa.moves for allowed, _ in moves})
    membership = np.array(
        [[True, *(byte in allowed for allowed in byte_sets)] for byte in range(256)]
    )
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    start = nfa.closure([0])
    restart_states = start if anywhere else frozenset()
    state_ids = {start: 0}
    subsets = [start]
    transitions = []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        transitions.append([])
        for byte in representatives.tolist():
            target = (
                nfa.closure(end for allowed, end in moves if byte in allowed)
                | restart_states
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states together; use fewer counted repeats"
            )
    accepts = [
        sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return np.array(transitions)[:, byte_classes], np.array(accepts, np.uint64)


@dataclass(frozen=True)
class Automaton:
    """A DFA. ``transitions[state, byte]`` is the next state; ``accepts[state]`` is a bitmask of matching patterns."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> Automaton:
        """Compile ``patterns`` to a minimal DFA, unanchored if ``anywhere`` and reversed if ``backwards``."""
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns")
        nfa = _Nfa(backwards)
        final_states = [nfa.add(_parse(pattern), 0) for pattern in patterns]
        transitions, accepts = _nfa_to_dfa(nfa, final_states, anywhere)

        # Minimize with Moore's algorithm: states share a block while they transition to the same block on every byte.
        columns = np.unique(transitions, axis=1)
        blocks = np.unique(accepts, return_inverse=True)[1]
        num_blocks = 0
        while blocks.max() + 1 > num_blocks:
            num_blocks = blocks.max() + 1
            signatures = np.column_stack((blocks, blocks[columns]))
            _, representatives, blocks = np.unique(
                signatures, axis=0, return_index=True, return_inverse=True
            )
        return cls(
            blocks[transitions[representatives]].astype(np.uint16, order="C"),
            accepts[representatives],
            int(blocks[0]),
        )

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes that are scanned in lockstep, each speculatively from the start state. If a
        lane's actual initial state differs, its states are recomputed until they agree with the speculative run.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR)
        steps = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, np.uint16)
        current = np.full(steps.shape[1], self.start)
        for step, column in enumerate(steps):
            states[step] = current = self.transitions.take(
                (current.astype(np.intp) << 8) | column
            )
        states = states.T.ravel()[: len(data)]
        unverified = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(unverified):
            expected = self.transitions[states[unverified - 1], data[unverified]]
            mismatches = unverified[expected != states[unverified]]
            states[unverified] = expected
            unverified = mismatches[mismatches < len(data) - 1] + 1
        return states

    @functools.cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], list[bool]]:
        accepting = self.accepts > 0
        dead = (self.transitions == np.arange(len(accepting))[:, None]).all(
            axis=1
        ) & ~accepting
        return self.transitions.tolist(), accepting.tolist(), dead.tolist()

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest match at ``start``, bounded by ``stop``, or ``start`` if none."""
        (transitions, accepting, dead), state, end = self._as_lists, self.start, start
        for pos in range(start, stop):
            state = transitions[state][data[pos]]
            if accepting[state]:
                end = pos + 1
            elif dead[state]:
                break
        return end
