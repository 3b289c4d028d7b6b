"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The *context* of a suffix starts as its first byte and is extended to its longest Lyndon prefix.
Suffixes with the same context form a group.

1. Visit groups in descending order. Append each member's context to that of the previous
   smaller suffix, and move that suffix to a new group immediately after its old one.
2. Visit groups in ascending order. Members of a group differ only after their context,
   and the remainder is a smaller suffix whose rank is already known.

Strings are sorted as a batch, processing one group per string in each step, so every step is vectorized.
Each suffix is visited once per phase and moves at most one other suffix. Steps use counting sort
rather than comparison sort, so the total work is linear in the input size.
"""

import numpy as np

from colophon.llm.arrays import parent_indices, concat_ranges, run_offsets
from colophon.llm.texts import Texts


def suffix_arrays(strings: Texts) -> np.ndarray:
    """Return the concatenated per-string suffix arrays as offsets into ``strings.data``, which must be under 1 GB."""
    groups = _SuffixGroups(strings)
    size = len(strings.data)
    base_offsets = strings.offsets[:-1]
    ends = strings.offsets[1:]
    steps = []
    while (is_active := ends > base_offsets).any():
        base_offsets = base_offsets[is_active]
        ends = ends[is_active]
        starts = groups.bottom_under[ends].astype(int)
        steps.append((base_offsets, starts, ends - starts, *groups.visit(starts)))
        ends = starts

    # Ranks are 1-based within each string; the empty suffix has rank 0.
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    for base_offsets, starts, counts, members, repeats, tails in reversed(steps):
        # The tail sorts before the context, so suffixes with more context repetitions sort later.
        ordered = members[_radix_argsort(parent_indices(counts), repeats, ranks[tails])]
        slots = concat_ranges(starts, counts)
        order[slots], ranks[ordered] = ordered, slots - (base_offsets - 1).repeat(
            counts
        )
    return order


def _radix_argsort(*keys: np.ndarray) -> np.ndarray:
    """Stably argsort by non-negative integer keys, primary key first. NumPy uses counting sort for single bytes."""
    digits = [
        (key >> shift).astype(np.uint8)
        for key in reversed(keys)
        for shift in range(0, int(key.max(initial=0)).bit_length(), 8)
    ]
    return np.lexsort(digits) if digits else np.arange(len(keys[0]))


class _SuffixGroups:
    """Suffixes grouped and ordered by context. Each group occupies the slot range ``[bottom, top)``.

    Each group stores its initial members in text order; any that have since changed group are skipped on visit.
    Unvisited suffixes form a doubly linked list in text order, with position ``len(data)`` as the null sentinel.
    """

    def __init__(self, strings: Texts):
        self._none = size = len(strings.data)
        # Store the fields of each suffix, and of each slot, contiguously for cache locality.
        self._bottom, self._previous, self._next = np.empty((size + 1, 3), np.int32).T
        self.bottom_under, self._top, self._list_start, self._founders = np.empty(
            (size + 1, 4), np.int32
        ).T
        self._lists = np.empty(2 * size, np.int32)
        self._listed = 0
        self._previous[:], self._next[:] = np.arange(
            -1, size, dtype=np.int32
        ), np.arange(1, size + 2, dtype=np.int32)
        self._previous[strings.offsets] = self._next[strings.offsets - 1] = self._none
        string_ids = parent_indices(strings.lengths)
        suffixes = _radix_argsort(string_ids, strings.data)
        runs = run_offsets(string_ids << 8 | strings.data[suffixes])
        self._found(suffixes, runs, runs[:-1])

    def visit(
        self, group_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Process and unlink the given groups, each of which is the highest unvisited group of its string.

        Returns the members, their context repetition counts and the start offsets of the remaining suffix tails.
        """
        initial_sizes = self._founders[group_starts].astype(int)
        members = self._lists[
            concat_ranges(self._list_start[group_starts], initial_sizes)
        ].astype(int)
        members = members.compress(
            self._bottom[members] == group_starts.repeat(initial_sizes)
        )
        previous = self._previous[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = previous[1:] != members[:-1]
        runs = is_boundary.nonzero()[0]
        lengths = runs[1:] - runs[:-1]
        last_indices = runs[1:] - 1
        prev_smaller = previous[runs[:-1]].astype(int)
        tails = self._next[members[last_indices]].astype(int)
        self._next[prev_smaller], self._previous[tails] = tails, prev_smaller
        has_previous = prev_smaller != self._none
        self._promote(prev_smaller[has_previous], lengths[has_previous] - 1)
        return (
            members,
            last_indices.repeat(lengths) - np.arange(len(members)),
            tails.repeat(lengths),
        )

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their old ones, ordered by ascending context repetitions."""
        group_starts = self._bottom[suffixes]
        order = _radix_argsort(group_starts, repeats)
        keys = (group_starts.astype(int) << 32 | repeats)[order]
        new_runs = run_offsets(keys)
        group_starts = keys[new_runs[:-1]] >> 32
        old_runs = run_offsets(group_starts)
        group_starts = group_starts[old_runs[:-1]]
        run_starts = new_runs[old_runs[:-1]]
        run_ends = new_runs[old_runs[1:]]
        self._top[group_starts] = ends = self._top[group_starts] - (
            run_ends - run_starts
        )
        is_nonempty = ends > group_starts
        self.bottom_under[ends[is_nonempty]] = group_starts[is_nonempty]
        self._found(
            suffixes[order],
            new_runs,
            new_runs[:-1] + (ends - run_starts).repeat(old_runs[1:] - old_runs[:-1]),
        )

    def _found(
        self, suffixes: np.ndarray, runs: np.ndarray, group_starts: np.ndarray
    ) -> None:
        """Create a group for each run of suffixes."""
        sizes = runs[1:] - runs[:-1]
        self._top[group_starts] = group_ends = group_starts + sizes
        self.bottom_under[group_ends], self._bottom[suffixes] = (
            group_starts,
            group_starts.repeat(sizes),
        )
        self._list_start[group_starts], self._founders[group_starts] = (
            self._listed + runs[:-1],
            sizes,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)
