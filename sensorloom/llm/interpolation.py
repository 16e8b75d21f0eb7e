"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from a uniform distribution over the vocabulary plus one unknown token, each order mixes in
its maximum-likelihood estimate::

    p_n = weight * count(n-gram) / count(context) + (1 - weight) * p_(n-1)

The weight depends on the order and on the context count, bucketed by ``floor(2 * log2(count))``.
Weights are fitted one order at a time by expectation-maximisation (EM) on a subset of the training
documents that is held out ("deleted") from the counts. Scoring uses the full training counts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, when, xxhash64

from sensorloom.llm import arrays, frames
from sensorloom.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedBlock,
    NgramCounts,
)
from sensorloom.scratch import passing_scratch

_BUCKETS = 128
_MIN_BUCKET_TOKENS = 100
_RATIO_BINS_PER_OCTAVE = 16
_RATIO_OCTAVES = 128
_WEIGHT_TOLERANCE = 1e-8


class InterpolatedModel:
    """An n-gram model that trains on the rows where ``is_training`` is true and scores all rows.

    ``deleted_percent`` of the training texts are used to fit the weights. They are selected by text
    hash, so duplicates land in the same split. ``weights`` holds one array per order, indexed by
    bucket. If the deleted split is empty, all weights are 1/2. If there is no training text at all,
    every token has probability 1.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        deleted_percent: int = 10,
    ):
        if order < 1:
            raise ValueError("the order must be at least 1")
        is_deleted = pmod(xxhash64(frames.sanitize_text()), 100) < deleted_percent
        training_role = when(is_deleted, DELETED).otherwise(RETAINED)
        role = when(is_training, training_role).otherwise(UNSEEN)
        self._id_type = docs.select("doc_id").dtypes[0][1]
        self._counts = NgramCounts(docs, role, order)
        self.weights = _learn_weights(self._counts)

    def scores(self) -> DataFrame:
        """Score documents of any length, returning one row each with only these columns:

        - ``doc_id``, which may be null or duplicated, and ``held_out``: true if not used in training.
        - ``n_tokens``: includes the end token, which is the only token of a null or empty text.
        - ``n_known``: number of its tokens seen in training, and ``train_tokens``: total training tokens.
        - ``score``: the text's log10 probability, and ``base_score``: the same under a unigram model
          with add-one smoothing. Training documents are scored with counts that include their own.
        """
        weights = self.weights
        n_tokens = self._counts.n_tokens
        n_types = self._counts.n_types

        def score_block(block: CountedBlock) -> pa.Table:
            n_docs = len(block.doc_ids)
            unigram_counts = block.counts[0]
            probs = _interpolate(block.counts, block.contexts, weights, n_types)
            base_probs = (unigram_counts + 1) / (n_tokens + n_types + 1)
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "held_out": np.full(n_docs, block.role == UNSEEN),
                    "n_tokens": np.diff(block.offsets),
                    "n_known": arrays.sum_by_group(unigram_counts > 0, block.offsets),
                    "train_tokens": np.full(n_docs, n_tokens),
                    "base_score": arrays.sum_by_group(
                        np.log10(base_probs), block.offsets, float
                    ),
                    "score": arrays.sum_by_group(np.log10(probs), block.offsets, float),
                }
            )

        schema = f"""
            doc_id {self._id_type}, held_out boolean, n_tokens bigint, n_known bigint,
            train_tokens bigint, base_score double, score double
        """
        return self._counts.map_blocks(score_block, schema)


def count_to_bucket(context_counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale buckets, with two buckets per power of two."""
    return (2 * np.log2(np.maximum(context_counts, 1))).astype(np.int64)


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    weights: Sequence[np.ndarray],
    n_types: int,
) -> np.ndarray:
    """Interpolate token probabilities over the orders in ``weights``. Unseen contexts get weight 0."""
    probs = np.full(counts.shape[1], 1 / (n_types + 1))
    for count, context_count, bucket_weights in zip(counts, contexts, weights):
        weight = bucket_weights.take(count_to_bucket(context_count)) * (
            context_count > 0
        )
        probs += weight * (count / np.maximum(context_count, 1) - probs)
    return probs


@passing_scratch()
def _learn_weights(counts: NgramCounts) -> list[np.ndarray]:
    """Fit weights from a bounded-size histogram of all deleted tokens by bucket and likelihood ratio."""
    column_names = [
        f"{kind}{n}" for kind in ("count", "context") for n in range(counts.order)
    ]
    tokens = counts.map_deleted_blocks(
        lambda block: pa.table([*block.counts, *block.contexts], column_names),
        ", ".join(f"{name} bigint" for name in column_names),
    )
    tokens = frames.materialize(tokens, "deleted-tokens")
    weights = []
    for _ in range(counts.order):
        build_histogram = partial(
            _count_likelihood_ratios, tuple(weights), counts.n_types
        )
        partial_histograms = frames.map_batches(
            tokens, build_histogram, "cell bigint, n bigint, ratios double"
        )
        histogram = partial_histograms.groupBy("cell").sum("n", "ratios").toArrow()
        cell_ids, token_counts, ratio_sums = (
            column.to_numpy() for column in histogram.columns
        )
        weights.append(
            _fit_em_weights(
                cell_ids % _BUCKETS, ratio_sums / token_counts, token_counts
            )
        )
    return weights


def _count_likelihood_ratios(
    lower_weights: Sequence[np.ndarray], n_types: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a histogram of per-token likelihood ratios of the next order to the lower orders."""
    token_counts = np.zeros(
        _BUCKETS * _RATIO_BINS_PER_OCTAVE * (_RATIO_OCTAVES + 1), np.int64
    )
    ratio_sums = np.zeros(len(token_counts))
    max_ratio = 2.0 ** (_RATIO_OCTAVES // 2)
    for batch in batches:
        counts, contexts = np.split(
            np.array([column.to_numpy() for column in batch.columns]), 2
        )
        count = counts[len(lower_weights)]
        context_count = contexts[len(lower_weights)]
        lower_probs = _interpolate(counts, contexts, lower_weights, n_types)
        is_seen = context_count > 0
        ratios = count[is_seen] / context_count[is_seen] / lower_probs[is_seen]
        bins = _RATIO_BINS_PER_OCTAVE * np.log2(
            np.clip(ratios, 1 / max_ratio, max_ratio) * max_ratio
        )
        cell_ids = bins.astype(np.int64) * _BUCKETS + count_to_bucket(
            context_count[is_seen]
        )
        np.add.at(token_counts, cell_ids, 1)
        np.add.at(ratio_sums, cell_ids, ratios)
    nonempty = np.flatnonzero(token_counts)
    yield pa.record_batch(
        [nonempty, token_counts[nonempty], ratio_sums[nonempty]],
        ["cell", "n", "ratios"],
    )


def _fit_em_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight with EM. One pseudocount per component keeps it away from 0 and 1."""
    bucket_to_group = _merge_sparse_buckets(
        np.bincount(buckets, token_counts, _BUCKETS)
    )
    groups = bucket_to_group[buckets]
    group_sizes = np.bincount(groups, token_counts, _BUCKETS)
    weights = np.full(_BUCKETS, 0.5)
    while True:
        weighted = weights[groups] * ratios
        expected = np.bincount(
            groups, token_counts * weighted / (weighted + 1 - weights[groups]), _BUCKETS
        )
        prev_weights = weights
        weights = (expected + 1) / (group_sizes + 2)
        if np.abs(weights - prev_weights).max() < _WEIGHT_TOLERANCE:
            return weights[bucket_to_group]


def _merge_sparse_buckets(token_counts: np.ndarray) -> np.ndarray:
    """Assign group ids to adjacent buckets so that each group has enough tokens to fit a weight."""
    bucket_to_group = np.zeros(_BUCKETS, np.int64)
    group_id = 0
    group_size = 0
    for bucket, n_tokens in enumerate(token_counts):
        bucket_to_group[bucket], group_size = group_id, group_size + n_tokens
        if group_size >= _MIN_BUCKET_TOKENS:
            group_id, group_size = group_id + 1, 0
    return np.minimum(bucket_to_group, max(group_id - 1, 0))
