"""Distributed lookup of corpus-wide n-gram counts for every token, without a central count table.

Documents are packed into *blocks* of a few megabytes. Each block sends its distinct n-grams and
their local counts to *shards*, partitioned by n-gram hash. Each shard sums the counts and returns
the totals to each block in request order. This pre-aggregation means that even the most frequent
word is shuffled only once per block. The n-grams for each block and shard are sent as a single
compressed value.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. N-grams are
identified by a 64-bit hash. At the start of a text, the context is padded with start tokens.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from sensorloom.llm import arrays, frames
from sensorloom.llm.texts import WHITESPACE, Words, chunk_by_bytes
from sensorloom.session import get_shuffle_partitions

# Document roles. Retained and deleted documents both contribute to the counts, and deleted ones
# can also look up retained-only counts. Unseen documents look up counts without contributing.
RETAINED, DELETED, UNSEEN = range(3)

_BLOCK_BYTES = 2**23
_SHARD_NGRAMS = 2**21
_START, _END = arrays.mix64(np.array([1, 2], np.uint64))

_BLOCK_SCHEMA = "role int, n_docs bigint, n_tokens bigint, content binary"
_REQUEST_SCHEMA = "shard bigint, block bigint, role int, gaps binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard bigint, block bigint, role int, totals binary, retained binary, types bigint"
)


@dataclass(frozen=True)
class CountedBlock:
    """N-gram counts for a block, with one column per token and one row per order (unigrams first).

    ``counts`` holds the frequency of the n-gram ending at each token, and ``contexts`` how often
    its first n - 1 tokens were followed by any token. ``offsets`` groups tokens by document.
    """

    role: int
    doc_ids: pa.Array
    offsets: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray


class NgramCounts:
    """N-gram counts up to ``order`` for documents with a ``doc_id``, ``text`` and ``role``."""

    def __init__(self, docs: DataFrame, role: Column, order: int):
        texts_df = docs.select(
            "doc_id", frames.sanitize_text().alias("text"), role.alias("role")
        )
        packed_df = frames.map_batches(texts_df, _pack_blocks, _BLOCK_SCHEMA)
        blocks_df = packed_df.withColumn("block", monotonically_increasing_id())
        self._blocks = frames.materialize(blocks_df, "text-blocks")
        self._sizes = np.zeros((3, 2), np.int64)
        for role_id, *sizes in (
            self._blocks.groupBy("role").sum("n_docs", "n_tokens").collect()
        ):
            self._sizes[role_id] = sizes

        min_shards = math.ceil(self._sizes[:, 1].sum() / _SHARD_NGRAMS)
        shards = max(min_shards, 4 * get_shuffle_partitions(docs.sparkSession))
        # Process one order at a time, so that only one order's requests are on disk at once.
        response_dfs = [self._exchange(n, shards) for n in range(1, order + 1)]
        self._replies = reduce(DataFrame.union, response_dfs)
        self.order = order
        self.n_tokens = int(self._sizes[[RETAINED, DELETED], 1].sum())
        self.n_types = response_dfs[0].agg(F.sum("types")).first()[0] or 0

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from retained and deleted documents."""
        sizes = self._sizes[RETAINED] + self._sizes[DELETED]
        return self._map(lit(True), "totals", sizes, func, schema)

    def map_deleted_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to blocks of deleted documents, using counts from retained documents."""
        return self._map(
            col("role") == DELETED, "retained", self._sizes[RETAINED], func, schema
        )

    def _exchange(self, n: int, shards: int) -> DataFrame:
        requests_df = frames.map_batches(
            self._blocks, partial(_build_count_requests, n, shards), _REQUEST_SCHEMA
        )
        responses_df = requests_df.groupBy("shard").applyInArrow(
            _build_count_responses, _RESPONSE_SCHEMA
        )
        return frames.materialize(responses_df.withColumn("n", lit(n)), "ngram-counts")

    def _map(
        self, predicate: Column, counts_col: str, sizes: np.ndarray, func, schema: str
    ) -> DataFrame:
        order = self.order

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(_build_counted_block(block, responses, order, *sizes))

        responses_df = self._replies.filter(predicate).selectExpr(
            "block", "n", "shard", f"{counts_col} counts"
        )
        grouped_blocks = self._blocks.filter(predicate).groupBy("block")
        return grouped_blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in arrays.coalesce_batches(batches, 4 * _BLOCK_BYTES):
        for role in batch["role"].unique():
            docs = batch.filter(pc.equal(batch["role"], role)).drop_columns("role")
            for row_slice in chunk_by_bytes(docs["text"], _BLOCK_BYTES):
                block = docs[row_slice]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write_batch(block)
                n_tokens = Words.of(block["text"], WHITESPACE).offsets[-1] + len(block)
                columns = [
                    [role],
                    [len(block)],
                    [n_tokens],
                    [sink.getvalue().to_pybytes()],
                ]
                yield pa.record_batch(
                    columns, ["role", "n_docs", "n_tokens", "content"]
                )


def _unpack_block(content: pa.Scalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block and return its document ids, token hashes and per-document offsets."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    docs = pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()
    words = Words.of(docs["text"], WHITESPACE, lower_case=True)
    tokens = np.insert(words.hashes(), words.offsets[1:], _END)
    return docs["doc_id"], tokens, words.offsets + np.arange(len(words.offsets))


def _ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each n up to ``order``, yield the hashes of the n-grams ending at each token."""
    ngrams = arrays.mix64(tokens)
    yield ngrams
    for _ in range(order - 1):
        ngrams = arrays.mix64(
            _lag_within_groups(ngrams, offsets, _START) * arrays.GOLDEN_GAMMA + tokens
        )
        yield ngrams


def _lag_within_groups(
    values: np.ndarray, offsets: np.ndarray, fill_value
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _build_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, role, content in zip(
            batch["block"], batch["role"], batch["content"]
        ):
            *_, ngrams = _ngrams(*_unpack_block(content)[1:], n)
            ngrams.sort()
            run_offsets = arrays.find_run_offsets(ngrams)
            keys = ngrams[run_offsets[:-1]]
            counts = np.diff(run_offsets).astype(np.uint32)
            shard_ids = ((keys >> 32) * shards >> 32).view(np.int64)
            shard_starts = arrays.find_run_offsets(shard_ids)[:-1]
            deltas = np.diff(keys, prepend=keys[:1])
            deltas[shard_starts] = keys[shard_starts]
            yield pa.record_batch(
                {
                    "shard": shard_ids[shard_starts],
                    "block": pa.repeat(block_id, len(shard_starts)),
                    "role": pa.repeat(role, len(shard_starts)),
                    "gaps": list(map(arrays.pack, np.split(deltas, shard_starts[1:]))),
                    "counts": list(
                        map(arrays.pack, np.split(counts, shard_starts[1:]))
                    ),
                }
            )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    request_keys = [
        arrays.unpack(deltas, np.uint64).cumsum()
        for deltas in requests["gaps"].to_pylist()
    ]
    counts = [
        arrays.unpack(packed, np.uint32) for packed in requests["counts"].to_pylist()
    ]
    sizes = np.array([len(keys) for keys in request_keys])
    roles = requests["role"].to_numpy()
    ngram_ids = np.unique(np.concatenate(request_keys), return_inverse=True)[1]
    counts = np.concatenate(counts)
    key_roles = np.repeat(roles, sizes)
    totals = np.bincount(ngram_ids, counts * (key_roles != UNSEEN)).astype(np.int64)
    retained_totals = np.bincount(ngram_ids, counts * (key_roles == RETAINED)).astype(
        np.int64
    )

    ids_by_request = np.split(ngram_ids, np.cumsum(sizes)[:-1])
    retained_payloads = [
        arrays.pack(retained_totals[ids]) if role == DELETED else None
        for ids, role in zip(ids_by_request, roles)
    ]
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "role")},
            "totals": [arrays.pack(totals[ids]) for ids in ids_by_request],
            "retained": pa.array(retained_payloads, pa.binary()),
            "types": [np.count_nonzero(totals)] + [0] * (len(ids_by_request) - 1),
        }
    )


def _build_counted_block(
    block: pa.Table, responses: pa.Table, order: int, n_docs: int, n_tokens: int
) -> CountedBlock:
    doc_ids, tokens, offsets = _unpack_block(block["content"][0])
    counts = np.empty((order, len(tokens)), np.int64)
    contexts = np.full_like(counts, n_tokens)
    for row, ngrams in enumerate(_ngrams(tokens, offsets, order)):
        payloads = responses.filter(pc.equal(responses["n"], row + 1)).sort_by("shard")[
            "counts"
        ]
        totals = np.concatenate(
            [arrays.unpack(payload, np.int64) for payload in payloads.to_pylist()]
        )
        counts[row] = totals[np.unique(ngrams, return_inverse=True)[1]]
        if row:
            contexts[row] = _lag_within_groups(counts[row - 1], offsets, n_docs)
    return CountedBlock(block["role"][0].as_py(), doc_ids, offsets, counts, contexts)
