"""Set similarity join within a single tile, based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (2017).

*Index-level skipping* splits each inverted list into blocks by set size, sorts each block by token position, and stops
scanning a block at the first entry that fails the position filter. *Answer-level skipping* intersects only a few leader
sets with their candidates, and derives the overlaps of similar sets (followers) from their leader's results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rungwise.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)

# Maximum number of difference matrix cells held in memory at once.
_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class Prefixes:
    """Prefix entries of all sets, sorted by set and then position. Set IDs are assigned in order of set size."""

    bounds: np.ndarray
    tokens: np.ndarray
    positions: np.ndarray
    is_owned: np.ndarray
    """Whether this tile is responsible for pairs that have this token as their first common token."""


class SkippingIndex:
    """Inverted index over the prefixes of the sets selected by ``is_indexed``."""

    def __init__(
        self,
        prefixes: Prefixes,
        sizes: np.ndarray,
        is_indexed: np.ndarray,
        threshold: Fraction,
    ):
        self._prefixes, self._sizes = prefixes, sizes
        self._above, self._below = threshold.as_integer_ratio()
        # Lists, blocks and entries use packed 64-bit keys: the list or block ID in the high bits, and the set size
        # (for a block) or token position (for an entry) in the low bits.
        self._lists = np.unique(prefixes.tokens, return_inverse=True)[1] << 32
        set_ids = parent_indices(np.diff(prefixes.bounds))
        # A set is only probed by sets at least as large, so a shorter prefix is enough for indexing.
        in_index_prefix = prefixes.positions <= sizes[set_ids] - self.least_overlap(
            sizes[set_ids], sizes[set_ids]
        )
        entries = np.flatnonzero(is_indexed[set_ids] & in_index_prefix)
        block_keys = self._lists[entries] + sizes[set_ids[entries]]
        order = np.lexsort((prefixes.positions[entries], block_keys))
        entries = entries[order]
        block_keys = block_keys[order]
        self._block_bounds = run_bounds(block_keys)
        self._blocks = block_keys[self._block_bounds[:-1]]
        self._entries = (
            parent_indices(np.diff(self._block_bounds)) << 32
        ) + prefixes.positions[entries]
        self._entry_sets = set_ids[entries]

    def least_overlap(self, size, other_size):
        """Return the minimum number of tokens two sets must share to reach the similarity threshold."""
        return -(-self._above * (size + other_size) // (self._above + self._below))

    def candidates(self, probe: int) -> np.ndarray:
        """Return the lower-ID sets that may match ``probe`` and whose first token in common with it this tile owns."""
        probe_slice = slice(*self._prefixes.bounds[probe : probe + 2])
        size = self._sizes[probe]
        list_keys = self._lists[probe_slice]
        min_size = -(-self._above * size // self._below)
        n_remaining = size - self._prefixes.positions[probe_slice]
        max_size = np.minimum(
            size, n_remaining * (self._above + self._below) // self._above - size
        )
        first_block = np.searchsorted(self._blocks, list_keys + min_size)
        n_blocks = np.maximum(
            np.searchsorted(self._blocks, list_keys + max_size, "right") - first_block,
            0,
        )
        block_ids = concat_ranges(first_block, n_blocks)

        block_set_sizes = self._blocks[block_ids] & 0xFFFFFFFF
        max_position = block_set_sizes - self.least_overlap(size, block_set_sizes)
        starts = self._block_bounds[block_ids]
        n_scanned = (
            np.searchsorted(self._entries, (block_ids << 32) + max_position, "right")
            - starts
        )
        matched_sets = self._entry_sets[concat_ranges(starts, n_scanned)]

        first_common_token = np.full(len(self._sizes), len(list_keys))
        np.minimum.at(
            first_common_token,
            matched_sets,
            np.repeat(parent_indices(n_blocks), n_scanned),
        )
        return np.flatnonzero(
            np.append(self._prefixes.is_owned[probe_slice], False)[
                first_common_token[:probe]
            ]
        )


class EncodedSets:
    """Sets of hashes, dictionary-encoded as dense IDs so that a membership test is an array lookup."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        unique_hashes, self._tokens = np.unique(hashes, return_inverse=True)
        self._bounds, self.sizes = bounds, np.diff(bounds)
        self._place_in_leader = np.full(len(unique_hashes), -1)

    def compare(self, leader: int, members: np.ndarray) -> "Answers":
        """Compute the overlap and symmetric difference of ``leader`` with each of ``members``, token by token."""
        leader_tokens = self._tokens[slice(*self._bounds[leader : leader + 2])]
        member_tokens = self._tokens[
            concat_ranges(self._bounds[members], self.sizes[members])
        ]
        member_indices = parent_indices(self.sizes[members])
        self._place_in_leader[leader_tokens] = np.arange(len(leader_tokens))
        leader_positions = self._place_in_leader[member_tokens]
        self._place_in_leader[leader_tokens] = -1
        is_shared = leader_positions >= 0
        is_missing = np.ones((len(members), len(leader_tokens)), bool)
        is_missing[member_indices[is_shared], leader_positions[is_shared]] = False
        missing_rows, missing_positions = np.nonzero(is_missing)
        overlaps = np.bincount(member_indices[is_shared], minlength=len(members))
        return Answers(
            len(leader_tokens),
            overlaps,
            np.append(member_indices[~is_shared], missing_rows),
            np.append(member_tokens[~is_shared], leader_tokens[missing_positions]),
        )


@dataclass(frozen=True)
class Answers:
    """A leader's ``overlaps`` with its member sets, and the tokens in its symmetric difference with each."""

    leader_size: int
    overlaps: np.ndarray
    differing_members: np.ndarray
    differing_tokens: np.ndarray

    def derive(self, followers: np.ndarray) -> np.ndarray:
        """Derive the overlaps of ``followers`` with all members from their symmetric differences with the leader.

        For leader L and distinct members X and Y, ``|X & Y| = |X & L| + |Y & L| - |L| + |(X ^ L) & (Y ^ L)|``.
        """
        derived_overlaps = (
            self.overlaps[followers, None] + self.overlaps - self.leader_size
        )
        order = np.argsort(self.differing_tokens)
        token_counts = np.diff(run_bounds(self.differing_tokens[order]))
        members = self.differing_members[order][
            np.repeat(token_counts > 1, token_counts)
        ]
        token_counts = token_counts[token_counts > 1]
        bounds = lengths_to_bounds(token_counts)
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(self.overlaps))
        for start in range(0, len(token_counts), chunk_size):
            chunk_counts = token_counts[start : start + chunk_size]
            diff_matrix = np.zeros((len(self.overlaps), len(chunk_counts)), np.float32)
            diff_matrix[
                members[bounds[start] : bounds[start + len(chunk_counts)]],
                parent_indices(chunk_counts),
            ] = 1
            derived_overlaps += (diff_matrix[followers] @ diff_matrix.T).astype(
                np.int32
            )
        return derived_overlaps


def verify_candidates(
    sets: EncodedSets, candidates: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set ID, candidate IDs, exact overlaps)`` for every set that has at least one candidate."""
    pending = {
        probe: candidate_ids
        for probe, candidate_ids in candidates.items()
        if len(candidate_ids)
    }
    while pending:
        leader, members = pending.popitem()
        answers = sets.compare(leader, members)
        yield leader, members, answers.overlaps
        # Deriving is only worthwhile when a set's overlap with the leader exceeds their symmetric difference.
        diff_sizes = sets.sizes[members] + answers.leader_size - 2 * answers.overlaps
        followers = [
            member
            for member in members[answers.overlaps > diff_sizes].tolist()
            if member in pending
        ]
        if not followers:
            continue
        required_ids = np.flatnonzero(
            np.bincount(np.concatenate([members, *map(pending.get, followers)]))
        )
        if len(required_ids) > len(members):
            answers = sets.compare(leader, required_ids)
        for follower, overlaps in zip(
            followers, answers.derive(np.searchsorted(required_ids, followers))
        ):
            candidate_ids = pending.pop(follower)
            yield follower, candidate_ids, overlaps[
                np.searchsorted(required_ids, candidate_ids)
            ]
