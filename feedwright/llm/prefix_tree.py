"""A trie of sorted sets that supports batched similarity lookups.

Each set has an overlap requirement, given in `needs`. Two sets match if `gain` times their overlap is at least the sum
of their requirements, which expresses a Jaccard threshold in integer arithmetic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import lengths_to_offsets, expand_ranges

register_pickle_by_value(__name__)


@dataclass
class Branch:
    """A trie node for the sets in `members`, which share a prefix ending in the tokens of `edge`.

    `best_case` is an upper bound for pruning: the maximum, over all members, of `gain` times the remaining length
    minus the overlap requirement.
    """

    members: np.ndarray
    edge: np.ndarray
    least_need: int
    greatest_need: int
    best_case: int
    children: list["Branch"] = field(default_factory=list)


class ProbeIndex:
    """An inverted index of probe sets, each an ascending array of token ids less than `tokens`."""

    def __init__(self, sets: Sequence[np.ndarray], needs: np.ndarray, tokens: int):
        self.needs, self._tokens = needs, tokens
        flat_tokens = np.concatenate(sets)
        lengths = [len(token_set) for token_set in sets]
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        self._ends = np.cumsum(lengths)
        self._by_owner = set_ids * tokens + flat_tokens
        self._holders = set_ids[np.argsort(flat_tokens)]
        self._holder_counts = np.bincount(flat_tokens, minlength=tokens)
        self._holder_starts = lengths_to_offsets(self._holder_counts)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        postings = self._holders[
            expand_ranges(self._holder_starts[tokens], self._holder_counts[tokens])
        ]
        return np.bincount(postings, minlength=len(self.needs))

    def remaining(self, probes: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens after `token` in each of `probes`."""
        return self._ends[probes] - np.searchsorted(
            self._by_owner, probes * self._tokens + token, side="right"
        )


class PrefixTree:
    """A compressed trie that stores each non-branching path as a single edge."""

    def __init__(self, sets: Sequence[np.ndarray], needs: np.ndarray, gain: int):
        order = np.array(
            sorted(
                range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
            )
        )
        prefix_lengths = np.array(
            [_common_prefix_length(sets[i], sets[j]) for i, j in pairwise(order)],
            np.int64,
        )
        max_scores = gain * np.array([len(token_set) for token_set in sets]) - needs

        self._gain, self._roots = gain, []
        stack = [(0, len(sets), 0, self._roots)]
        while stack:
            start, end, parent_depth, siblings = stack.pop()
            members = order[start:end]
            member_prefix_lengths = prefix_lengths[start : end - 1]
            path, required = sets[members[0]], needs[members]
            depth = member_prefix_lengths.min(initial=len(path))
            upper_bound = max_scores[members].max() - gain * depth
            siblings.append(
                Branch(
                    members,
                    path[parent_depth:depth],
                    required.min(),
                    required.max(),
                    upper_bound,
                )
            )
            if len(member_prefix_lengths):
                child_bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(member_prefix_lengths == depth)),
                    end,
                ]
                stack += (
                    (low, high, depth, siblings[-1].children)
                    for low, high in pairwise(child_bounds)
                )

    def links(self, probes: ProbeIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probes, members) groups in which every probe matches every member. Each matching pair appears once.

        The overlap along an edge is computed once for all sets below it. A probe stops descending as soon as it is
        guaranteed to match the whole subtree, or the remaining lengths rule out any match.
        """
        stack = [
            (root, np.arange(len(probes.needs)), -probes.needs) for root in self._roots
        ]
        while stack:
            branch, active_ids, scores = stack.pop()
            if len(branch.edge):
                scores = scores + self._gain * probes.overlaps(branch.edge)[active_ids]
            matches_all = scores >= branch.greatest_need
            if matches_all.any():
                yield active_ids[matches_all], branch.members
            if branch.children:
                remaining = probes.remaining(
                    active_ids, branch.edge[-1] if len(branch.edge) else -1
                )
                can_match = (scores + branch.best_case >= 0) & (
                    scores + self._gain * remaining >= branch.least_need
                )
                active_ids, scores = (
                    active_ids[can_match & ~matches_all],
                    scores[can_match & ~matches_all],
                )
                if len(active_ids):
                    stack += [(child, active_ids, scores) for child in branch.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.append(left[:length] != right[:length], True).argmax()
