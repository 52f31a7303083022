"""Exact Jaccard join over a bounded number of sets, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). Set ids are assigned in size order, and each set probes for matches among lower ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from spokehouse.llm.tasks import lengths_to_offsets, concat_ranges, run_bounds

_UNKNOWN = -1


class Member(NamedTuple):
    """A shingle set in a join tile. Its ``prefix`` tokens start at position ``unshared``."""

    shingles: np.ndarray
    unshared: int
    prefix: np.ndarray
    indexed: int
    probes: bool


class BlockIndex:
    """Inverted index over the first ``indexed`` prefix tokens of every member.

    Each posting list has one block per set size, sorted by the token's position in the set. A probe
    skips the rest of a block once an entry's position rules out the required overlap.
    """

    def __init__(self, members: Sequence[Member], threshold: Fraction):
        self._shared = threshold / (1 + threshold)
        counts = np.array([member.indexed for member in members])
        prefix_starts = np.array([member.unshared for member in members])
        tokens = np.concatenate([member.prefix[: member.indexed] for member in members])
        positions = concat_ranges(prefix_starts, prefix_starts + counts)
        sizes = np.repeat([len(member.shingles) for member in members], counts)
        order = np.lexsort((positions, sizes, tokens))
        tokens, sizes = tokens[order], sizes[order]
        bounds = np.union1d(run_bounds(tokens), run_bounds(sizes))
        self._starts = bounds[:-1]
        self._tokens, self._sizes = tokens[self._starts], sizes[self._starts]
        self._owners = np.repeat(np.arange(len(members)), counts)[order]
        self._places = np.repeat(self._starts, np.diff(bounds)) << 32 | positions[order]

    def candidates(self, set_id: int, member: Member) -> np.ndarray:
        """Return the ids below ``set_id`` that pass the prefix, length and position filters."""
        size = len(member.shingles)
        lo = self._tokens.searchsorted(member.prefix, "left")
        hi = self._tokens.searchsorted(member.prefix, "right")
        blocks = concat_ranges(lo, hi)
        remaining = np.repeat(size - member.unshared - np.arange(len(lo)), hi - lo)
        sizes = self._sizes[blocks]
        min_overlap = -(
            -(size + sizes) * self._shared.numerator // self._shared.denominator
        )
        eligible = (sizes <= size) & (min_overlap <= sizes) & (min_overlap <= remaining)
        starts = self._starts[blocks[eligible]]
        stops = self._places.searchsorted(
            starts << 32 | (sizes - min_overlap)[eligible], "right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops)])[:set_id]
        )


class OverlapCounter:
    """Compute exact intersection sizes, reusing a similar set's cached results when cheaper."""

    def __init__(self, members: Sequence[Member]):
        self.sizes = np.array([len(member.shingles) for member in members])
        self.derived = 0
        self._offsets = lengths_to_offsets(self.sizes)
        shingles = np.concatenate([member.shingles for member in members])
        order = shingles.argsort()
        self._lists = run_bounds(shingles[order])
        self._holders = np.repeat(np.arange(len(members), dtype=np.int32), self.sizes)[
            order
        ]
        self._elements = np.empty(len(shingles), np.int32)
        self._elements[order] = np.repeat(
            np.arange(len(self._lists) - 1), np.diff(self._lists)
        )
        self._marked = np.zeros(len(self._lists), bool)
        self._answers: dict[int, np.ndarray] = {}

    def between(
        self, set_id: int, candidate_ids: np.ndarray, donor: int | None
    ) -> np.ndarray:
        """Return the intersection size of ``set_id`` with each of ``candidate_ids``.

        ``donor`` is the set whose cached overlaps may be reused. It must have been queried already.
        """
        overlaps = np.full(len(self.sizes), _UNKNOWN, np.int32)
        if donor is not None:
            self._derive(set_id, candidate_ids, donor, overlaps)
        missing_ids = candidate_ids[overlaps[candidate_ids] == _UNKNOWN]
        if len(missing_ids):
            elements = self._elements[
                concat_ranges(
                    self._offsets[missing_ids], self._offsets[missing_ids + 1]
                )
            ]
            starts = lengths_to_offsets(self.sizes[missing_ids])[:-1]
            overlaps[missing_ids] = np.add.reduceat(
                self._in_set(elements, set_id), starts, dtype=np.int32
            )
        self._answers[set_id] = overlaps
        return overlaps[candidate_ids].astype(np.int64)

    def _derive(
        self, set_id: int, candidate_ids: np.ndarray, donor: int, overlaps: np.ndarray
    ) -> None:
        """If cheaper, fill ``overlaps`` by adjusting the donor's for added and removed elements."""
        elements = self._set(set_id)
        donor_elements = self._set(donor)
        added = elements[~self._in_set(elements, donor)]
        removed = donor_elements[~self._in_set(donor_elements, set_id)]
        is_cached = self._answers[donor] != _UNKNOWN
        changed = np.concatenate([added, removed])
        num_postings = (self._lists[changed + 1] - self._lists[changed]).sum()
        if num_postings < self.sizes[candidate_ids[is_cached[candidate_ids]]].sum():
            updated = (
                self._answers[donor] + self._holding(added) - self._holding(removed)
            )
            overlaps[is_cached] = updated[is_cached]
            self.derived += 1

    def _set(self, set_id: int) -> np.ndarray:
        return self._elements[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _in_set(self, elements: np.ndarray, set_id: int) -> np.ndarray:
        self._marked[self._set(set_id)] = True
        is_present = self._marked[elements]
        self._marked[self._set(set_id)] = False
        return is_present

    def _holding(self, elements: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            concat_ranges(self._lists[elements], self._lists[elements + 1])
        ]
        return np.bincount(set_ids, minlength=len(self.sizes))


def find_similar_members(
    members: Sequence[Member], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, match_ids, similarities)`` for each probing member that has matches.

    Sets are processed largest first, so each can reuse the overlaps of the most similar set that
    has already matched it, falling back to the previously processed set.
    """
    index = BlockIndex(members, threshold)
    counter = OverlapCounter(members)
    donor_ids = np.zeros(len(members), np.int64)
    best_similarity = np.zeros(len(members))
    previous_id = None
    for set_id in range(len(members) - 1, 0, -1):
        candidate_ids = (
            index.candidates(set_id, members[set_id]) if members[set_id].probes else ()
        )
        if len(candidate_ids) == 0:
            continue
        overlaps = counter.between(
            set_id,
            candidate_ids,
            donor_ids[set_id] if best_similarity[set_id] else previous_id,
        )
        previous_id = set_id
        union_sizes = counter.sizes[set_id] + counter.sizes[candidate_ids] - overlaps
        is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
        if is_match.any():
            match_ids = candidate_ids[is_match]
            similarities = overlaps[is_match] / union_sizes[is_match]
            improved = similarities > best_similarity[match_ids]
            donor_ids[match_ids[improved]], best_similarity[match_ids[improved]] = (
                set_id,
                similarities[improved],
            )
            yield set_id, match_ids, similarities
