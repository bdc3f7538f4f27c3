"""Compile BPE merges into a deterministic finite automaton (Berglund et al., 2024).

Transitions are labelled with tokens, and the automaton accepts only the token sequences that the
merges produce. Each word therefore matches exactly one path, whose labels are its encoding.

Token ids in this module follow creation order: base symbols first, then one id per merge.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from crosscurrent.llm.arrays import lengths_to_offsets

Merges = Sequence[tuple[int, int]]

_NONE = -1

# Vectorized steps have a fixed cost, so the last few words, possibly very long, use a scalar loop.
_FEWEST_IN_STEP = 24


class LabelTrie(NamedTuple):
    """A trie of transition labels, whose first nodes are the base symbols.

    ``children[rows[node] + symbol]`` is a valid child only if its ``parents`` entry is ``node``.
    """

    rows: np.ndarray
    children: np.ndarray
    parents: np.ndarray
    last_token: np.ndarray
    shorter_token: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, num_symbols: int, merges: Merges, reachable: Sequence[bool]
    ) -> LabelTrie:
        """Build a trie that matches only the ``reachable`` tokens."""
        token_symbols = [(symbol,) for symbol in range(num_symbols)]
        token_nodes, edges = list(range(num_symbols)), {}
        for left, right in merges:
            node = token_nodes[left]
            for symbol in token_symbols[right]:
                node = edges.setdefault((node, symbol), num_symbols + len(edges))
            token_nodes.append(node)
            token_symbols.append(token_symbols[left] + token_symbols[right])

        node_to_token = {
            node: token for token, node in enumerate(token_nodes) if reachable[token]
        }
        last_token = list(range(num_symbols))
        for (parent, _), node in edges.items():
            last_token.append(node_to_token.get(node, last_token[parent]))

        sources, labels = np.array(list(edges), np.int64).reshape(-1, 2).T
        lowest = np.full(len(last_token), num_symbols)
        highest = np.zeros(len(last_token), np.int64)
        np.minimum.at(lowest, sources, labels)
        np.maximum.at(highest, sources, labels)
        row_starts = 1 + lengths_to_offsets(np.maximum(highest - lowest + 1, 0))
        rows = row_starts[:-1] - lowest
        children = np.zeros(row_starts[-1] + 1, np.int64)
        children[rows[sources] + labels] = num_symbols + np.arange(len(edges))
        parents = np.append(np.full(num_symbols, _NONE), sources)
        fallback = np.append(last_token, _NONE)[parents[token_nodes]]
        tables = (
            rows,
            children,
            parents,
            last_token,
            fallback,
            list(map(len, token_symbols)),
        )
        return cls(*(np.asarray(table, np.int32) for table in tables))

    def longest_tokens(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each of ``positions``, indexed like ``symbols``."""
        longest = np.full_like(symbols, _NONE)
        nodes = symbols[positions]
        depth = 0
        longest[positions] = nodes
        while len(positions):
            depth += 1
            cells = self.rows.take(nodes) + symbols[depth:].take(positions)
            children = self.children.take(cells, mode="clip")
            matched = np.flatnonzero(self.parents.take(children) == nodes)
            positions = positions.take(matched)
            nodes = children.take(matched)
            longest[positions] = self.last_token.take(nodes)
        return longest


def _assign_token_columns(
    num_symbols: int, merges: Merges
) -> tuple[list[int], list[range]]:
    """Return each token's transition table column and the column range each merge blocks.

    A merged token inherits the transitions of its left token at the time of the merge, so blocking
    a token's column also blocks those later derived from it. These columns are kept contiguous.
    """
    subtree_sizes = [1] * (num_symbols + len(merges))
    shifts = []
    widths = []
    for token, (left, right) in reversed(list(enumerate(merges, num_symbols))):
        shifts.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[token]
        widths.append(subtree_sizes[right])
    columns = list(accumulate(subtree_sizes[: num_symbols - 1], initial=0))
    blocked = []
    for (left, right), shift, width in zip(merges, reversed(shifts), reversed(widths)):
        columns.append(columns[left] + shift)
        blocked.append(range(columns[right], columns[right] + width))
    return columns, blocked


class MergeAutomaton(NamedTuple):
    """A state-by-token transition table. All transitions on a token lead to ``targets[token]``.

    The last target is the start state. Nearly every cell has a transition, so the table stores
    only the sorted ranges of missing transitions (gaps).
    """

    symbols: int
    targets: np.ndarray
    columns: np.ndarray
    gap_starts: np.ndarray
    gap_ends: np.ndarray
    spellings: LabelTrie

    @classmethod
    def compile(cls, num_symbols: int, merges: Merges) -> MergeAutomaton:
        """Build the automaton by applying each merge to a start state with a self-loop per symbol.

        Merging ``left, right`` adds a merged-token transition across each such path, and redirects
        the ``left`` transitions to a copy of their target state that has no ``right`` transition.
        """
        columns, blocked = _assign_token_columns(num_symbols, merges)
        # A state is identified by the ranks of the merges that block some of its transitions.
        start: tuple[int, ...] = ()
        targets = [start] * num_symbols
        reachable = [True] * num_symbols
        for rank, (left, right) in enumerate(merges):
            has_path = not any(columns[right] in blocked[gap] for gap in targets[left])
            reachable.append(reachable[left] and reachable[right] and has_path)
            targets.append(targets[right])
            targets[left] = (*targets[left], rank)

        state_ids = {
            state: index for index, state in enumerate(dict.fromkeys([start, *targets]))
        }
        gap_starts = array("q", [0])
        gap_ends = array("q", [0])
        for state, state_id in state_ids.items():
            row_offset = state_id * len(columns)
            for gap in sorted(
                (blocked[rank] for rank in state), key=lambda gap: gap.start
            ):
                if row_offset + gap.start > gap_ends[-1]:
                    gap_starts.append(row_offset + gap.start)
                    gap_ends.append(row_offset + gap.stop)
                else:
                    gap_ends[-1] = max(gap_ends[-1], row_offset + gap.stop)
        index_dtype = np.int32 if len(state_ids) * len(columns) < 2**31 else np.int64
        tables = (
            [state_ids[state] for state in [*targets, start]],
            columns,
            gap_starts,
            gap_ends,
        )
        arrays = (np.array(table, index_dtype) for table in tables)
        return cls(num_symbols, *arrays, LabelTrie.of(num_symbols, merges, reachable))

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has a transition on the corresponding token."""
        cells = states * len(self.columns) + self.columns.take(tokens)
        order = np.argsort(cells)
        gap_indices = np.empty_like(order)
        gap_indices[order] = (
            self.gap_starts.searchsorted(cells.take(order), side="right") - 1
        )
        return cells >= self.gap_ends.take(gap_indices)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words given as symbols, returning their tokens and per-word offsets.

        All words advance in lockstep. Each takes the longest matching transition and backtracks
        at a dead end. Only one path reaches any position, so the step count is linear in length.
        """
        lengths = self.spellings.lengths
        fallback = self.spellings.shorter_token
        delimited = np.insert(symbols.astype(np.int32), offsets[1:], self.symbols)
        starts = offsets + np.arange(len(offsets))
        longest = self.spellings.longest_tokens(
            delimited, np.flatnonzero(delimited != self.symbols)
        )
        ending_at = np.full(len(delimited), _NONE, np.int32)
        positions = starts[:-1].copy()
        tokens = longest[positions]
        while len(positions) >= _FEWEST_IN_STEP:
            can_advance = self.has_arcs(
                self.targets.take(ending_at.take(positions - 1)), tokens
            )
            positions += lengths.take(tokens) * can_advance
            ending_at[positions[can_advance] - 1] = tokens[can_advance]
            tokens = np.where(
                can_advance, longest.take(positions), fallback.take(tokens)
            )
            dead_ends = np.flatnonzero(~can_advance & (tokens == _NONE))
            while len(dead_ends):
                prev_tokens = ending_at[positions[dead_ends] - 1]
                ending_at[positions[dead_ends] - 1] = _NONE
                positions[dead_ends] -= lengths[prev_tokens]
                tokens[dead_ends] = fallback[prev_tokens]
                dead_ends = dead_ends[fallback[prev_tokens] == _NONE]
            unfinished = np.flatnonzero(delimited.take(positions) != self.symbols)
            positions = positions.take(unfinished)
            tokens = tokens.take(unfinished)
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._finish_word(
                position, token, memoryview(longest), memoryview(ending_at)
            )
        ends = np.flatnonzero(ending_at != _NONE)
        return ending_at[ends], np.searchsorted(ends, starts)

    def _finish_word(
        self, position: int, token: int, longest: memoryview, ending_at: memoryview
    ) -> None:
        """Finish encoding one word in a scalar loop, trying ``token`` at ``position`` first."""
        targets = memoryview(self.targets)
        columns = memoryview(self.columns)
        gap_starts = memoryview(self.gap_starts)
        gap_ends = memoryview(self.gap_ends)
        lengths, fallback = map(
            memoryview, (self.spellings.lengths, self.spellings.shorter_token)
        )
        while token != _NONE:
            cell = targets[ending_at[position - 1]] * len(columns) + columns[token]
            if cell >= gap_ends[bisect_right(gap_starts, cell) - 1]:
                position += lengths[token]
                ending_at[position - 1], token = token, longest[position]
                continue
            while fallback[token] == _NONE:
                token, ending_at[position - 1] = ending_at[position - 1], _NONE
                position -= lengths[token]
            token = fallback[token]
