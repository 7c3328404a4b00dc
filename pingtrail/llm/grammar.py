"""Re-Pair grammar compression for token id sequences, with random-access decoding.

Standard Re-Pair replaces the single most frequent adjacent pair with a new symbol and then recounts. Here each round
replaces many frequent pairs at once, resolving overlaps by frequency, so it takes only a few vectorized passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pingtrail.llm.batches import lengths_to_offsets
from pingtrail.llm.word_cache import TOKEN_ID

# A rule takes three integers to store and saves one per occurrence.
MIN_PAIR_COUNT = 4
PAIRS_PER_ROUND = 16384
# Compression stops after the first round that shrinks the sequence by no more than this fraction.
MIN_GAIN = 0.02

_SLOT_BITS = 18
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols. The lowest symbols index ``terminals`` (token ids); the rest are rules.

    Rule ``n`` expands to the symbols ``lefts[n]`` and ``rights[n]``, and to ``lengths[n]`` ids when fully expanded.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        first_rule = len(self.terminals)
        sizes = np.concatenate(
            (np.ones(first_rule, np.int64), self.lengths.astype(np.int64))
        )
        offsets = lengths_to_offsets(sizes[self.sequence])
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(
                f"The grammar has {offsets[-1]} ids, not those from {start} to {stop}"
            )
        ids = np.empty(stop - start, TOKEN_ID)
        symbols = self.sequence.astype(np.int64)
        positions = offsets[:-1] - start
        while len(symbols):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            leaves = np.flatnonzero(symbols < first_rule)
            nonterminals = np.flatnonzero(symbols >= first_rule)
            ids[positions[leaves]] = self.terminals[symbols[leaves]]
            rules = symbols[nonterminals] - first_rule
            positions = positions[nonterminals]
            symbols = np.concatenate(
                (self.lefts[rules], self.rights[rules]), dtype=np.int64
            )
            positions = np.concatenate(
                (positions, positions + sizes[symbols[: len(rules)]])
            )
        return ids


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * (_HASH_MULTIPLIER >> (64 - bits))) >> (bits - _SLOT_BITS)


def _select_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Select this round's pairs, most frequent first. On a hash collision, the lower-ranked pair is deferred."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[MIN_PAIR_COUNT - 1 :]
    frequent = shifted.compress(shifted == sorted_pairs[: len(shifted)])
    run_ends = np.flatnonzero(
        np.append(frequent[:-1] != frequent[1:], len(frequent) > 0)
    )
    distinct = frequent[run_ends]
    counts = np.diff(run_ends, prepend=-1)
    ranked = distinct[np.lexsort((_hash_slots(distinct), -counts))[:PAIRS_PER_ROUND]]
    return ranked[np.sort(np.unique(_hash_slots(ranked), return_index=True)[1])]


def _find_occurrences(
    pairs: np.ndarray, ranked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of every occurrence of the ``ranked`` pairs."""
    rank_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    rank_by_slot[_hash_slots(ranked)] = np.arange(len(ranked))
    ranks = rank_by_slot.take(_hash_slots(pairs))
    positions = np.flatnonzero(ranked.take(ranks) == pairs)
    return positions, ranks[positions]


def _resolve_overlaps(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping occurrences by rank. In a run of one symbol, every other one is selected."""
    selected = np.zeros(len(positions), bool)
    pending = np.arange(len(positions))
    priorities = 2 * ranks + (positions & 1).astype(np.int32)
    while len(pending):
        overlap = np.diff(positions) == 1
        prefer_left = priorities[:-1] < priorities[1:]
        accepted = np.ones(len(pending), bool)
        accepted[1:] &= ~(overlap & prefer_left)
        accepted[:-1] &= ~(overlap & ~prefer_left)
        selected[pending] = accepted
        resolved = accepted.copy()
        resolved[1:] |= overlap & accepted[:-1]
        resolved[:-1] |= overlap & accepted[1:]
        unresolved = np.flatnonzero(~resolved)
        pending = pending[unresolved]
        positions = positions[unresolved]
        priorities = priorities[unresolved]
    return np.flatnonzero(selected)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and the symbol pair of each new rule."""
    dtype, width = (np.uint32, 16) if next_symbol <= 1 << 16 else (np.uint64, 32)
    pairs = (sequence[:-1].astype(dtype, copy=False) << width) | sequence[1:]
    ranked = _select_frequent_pairs(pairs)
    if len(ranked):
        positions, ranks = _find_occurrences(pairs, ranked)
        selected = _resolve_overlaps(positions, ranks)
        positions = positions[selected]
        ranks = ranks[selected]
        is_frequent = np.bincount(ranks, minlength=len(ranked)) >= MIN_PAIR_COUNT
        replace_mask = is_frequent.take(ranks)
        positions = positions[replace_mask]
        ranks = ranks[replace_mask]
        ranked = ranked[is_frequent]
        sequence[positions] = (
            np.cumsum(is_frequent, dtype=np.uint32) + (next_symbol - 1)
        ).take(ranks)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
    return sequence, np.stack(np.divmod(ranked, 1 << width), axis=1).astype(np.uint32)


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of token ids into a grammar."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
    rules = np.empty((0, 2), np.uint32)
    sizes = np.ones(len(terminals), np.int64)
    while True:
        prev_length = len(sequence)
        sequence, new_rules = _replace_pairs(sequence, len(sizes))
        rules = np.concatenate((rules, new_rules))
        sizes = np.concatenate((sizes, sizes[new_rules].sum(axis=1)))
        if prev_length - len(sequence) <= MIN_GAIN * prev_length:
            return Grammar(
                terminals, rules[:, 0], rules[:, 1], sizes[len(terminals) :], sequence
            )
