"""Task-local operations on a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text a *label* of ``depth`` MinHash values, each truncated to 16 bits. Leaves
sorted by label form a trie, where a node is a run of leaves that share a prefix. Two texts with
Jaccard similarity s share a prefix of length k with probability at least s ** k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorloom.llm import arrays
from sensorloom.llm.texts import WHITESPACE, Words

LEVEL_BYTES = 2

_PAIRS_PER_BATCH = 2**14
_SHINGLES_PER_BATCH = 2**11


@dataclass(frozen=True)
class LshForest:
    """The dimensions, similarity threshold and target recall of an LSH forest.

    Texts are similar if their shingle sets (``shingle_words`` consecutive words per shingle) have
    a Jaccard similarity of at least ``threshold``. A pair exactly at the threshold is found with
    probability at least ``recall``, and the probability increases with similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self._missed_at(1) >= 1 - self.recall:
            raise ValueError(
                "this threshold and recall are out of reach of so few trees"
            )

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that meets the target recall; shorter prefixes need not be searched."""
        return max(
            k for k in range(1, self.depth + 1) if self._missed_at(k) < 1 - self.recall
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a candidate pair.

        Similar texts fall below this cutoff rarely enough that the target recall is still met.
        """
        n_hashes = self.trees * self.depth
        s = self.threshold
        pmf = [
            math.comb(n_hashes, k) * s**k * (1 - s) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        ]
        false_negative_budget = 1 - self.recall - self._missed_at(self.shortest_prefix)
        return int(np.searchsorted(np.cumsum(pmf), false_negative_budget))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and offsets, splitting on ASCII whitespace and lowercasing A-Z."""
        return Words.of(texts, WHITESPACE, lower_case=True).shingles(self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count and MinHash ``signature`` (its labels in all trees)."""
        shingles, offsets = self.shingles(texts)
        hashes = shingles.astype(np.uint32)
        sizes = np.diff(offsets)
        nonempty_idx = np.flatnonzero(sizes)
        n_hashes = self.trees * self.depth
        multipliers = (
            arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((len(texts), n_hashes), np.uint16)
        permuted = np.empty_like(hashes)
        for index, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            signatures[nonempty_idx, index] = np.minimum.reduceat(
                permuted, offsets[nonempty_idx]
            )
        packed = arrays.to_binaries(
            signatures.ravel(), n_hashes * np.arange(len(texts) + 1)
        )
        return arrays.to_structs(size=sizes, signature=packed)

    def _missed_at(self, prefix_length: int) -> float:
        return (1 - self.threshold**prefix_length) ** self.trees


class Subtrie:
    """The leaves of one tree under a node at the shortest prefix length, sorted by label.

    Handles pairs of one ``left`` and one ``right`` leaf, excluding pairs that already collide in
    an earlier tree. The two sides must be either identical or disjoint.
    """

    def __init__(
        self,
        labels: np.ndarray,
        tree: int,
        shortest: int,
        left: np.ndarray,
        right: np.ndarray,
    ):
        self._labels = labels
        self._tree = tree
        self._shortest = shortest
        self._left, self._right = left, right
        earlier_prefixes = labels[:, :tree, :shortest] @ (
            arrays.GOLDEN_GAMMA ** np.arange(shortest, dtype="u8")
        )
        is_new_pair = ~(earlier_prefixes[left, None] == earlier_prefixes[right]).any(
            axis=2
        )
        if len(left) == len(labels):
            is_new_pair &= left[:, None] < right
        self._cells = np.nonzero(is_new_pair)
        self._pairs = left[self._cells[0]], right[self._cells[1]]

    def matched_prefixes(self, least_agreement: int) -> np.ndarray:
        """Return the prefix length at which each leaf's search stops, or 0 if it has no candidates.

        Candidates are leaves that match on at least ``least_agreement`` MinHash values across the
        full signature. The search starts from the leaf's full label and shortens the prefix one
        level at a time until its node contains all of its candidates.
        """
        prefix_lengths, (a, b) = np.zeros(len(self._labels), np.int32), self._pairs
        if not len(a):
            return prefix_lengths
        signatures = self._labels.reshape(len(prefix_lengths), -1)
        batches = (
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(a), _PAIRS_PER_BATCH)
        )
        match_counts = np.concatenate(
            [
                (signatures[a[batch]] == signatures[b[batch]]).sum(axis=1)
                for batch in batches
            ]
        )
        is_pending = match_counts >= least_agreement
        nodes = self._nodes()
        for length in range(self._labels.shape[2], self._shortest - 1, -1):
            a, b = a[is_pending], b[is_pending]
            if not len(a):
                break
            prefix_lengths[a] = prefix_lengths[b] = length
            is_pending = nodes[a, length - 1] != nodes[b, length - 1]
        return prefix_lengths

    def links(
        self, forest: LshForest, prefix_lengths: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs within each other's matched prefix that pass an exact Jaccard check."""
        a, b = self._pairs
        nodes = self._nodes()
        level = np.maximum(prefix_lengths[a], prefix_lengths[b]) - 1
        sizes, overlaps = self._overlaps(*forest.shingles(texts))
        intersections = overlaps[self._cells]
        is_similar = (
            intersections / (sizes[a] + sizes[b] - intersections) >= forest.threshold
        )
        is_match = is_similar & (nodes[a, level] == nodes[b, level])
        return a[is_match], b[is_match]

    def _nodes(self) -> np.ndarray:
        """Return the trie node id of each leaf at each level."""
        labels = self._labels[:, self._tree]
        is_new_node = np.logical_or.accumulate(
            labels != np.roll(labels, 1, axis=0), axis=1
        )
        return is_new_node.cumsum(axis=0)

    def _overlaps(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct shingle counts per leaf and intersection sizes per left-right pair."""
        n_leaves = len(offsets) - 1
        _, inverse = np.unique(shingles, return_inverse=True)
        keys = np.sort(inverse * n_leaves + arrays.offsets_to_group_ids(offsets))
        shingle_ids, leaf_ids = np.divmod(
            keys[arrays.find_run_offsets(keys)[:-1]], n_leaves
        )
        sizes = np.bincount(leaf_ids)
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        columns = (is_shared.cumsum() - 1)[shingle_ids[shared_mask]]
        leaf_ids = leaf_ids[shared_mask]

        overlaps = np.zeros((len(self._left), len(self._right)), np.int64)
        batch_offsets = arrays.find_run_offsets(columns // _SHINGLES_PER_BATCH)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            batch_columns = columns[start:end] % _SHINGLES_PER_BATCH
            incidence = np.zeros((n_leaves, batch_columns[-1] + 1), np.float32)
            incidence[leaf_ids[start:end], batch_columns] = 1
            overlaps += (incidence[self._left] @ incidence[self._right].T).astype(
                np.int64
            )
        return sizes, overlaps
