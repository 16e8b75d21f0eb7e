"""A positional inverted index, partitioned by document.

The index is a Parquet directory with one row per *segment*, which covers a few megabytes of
documents. Each segment has its own term dictionary and a sorted posting list per term. Frequent terms
are therefore spread across all segments, and neither indexing nor searching shuffles any postings.

Terms are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. They are
compared as strings, not as hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from sensorloom.llm import arrays, frames
from sensorloom.llm.texts import NOT_ALPHANUMERIC, Words, chunk_by_bytes

_SEGMENT_BYTES = 2**23
_QUERY_BLOCK_BYTES = 2**20
_CANDIDATES_PER_BATCH = 2**20

_POSTING_COLUMNS = ("terms", "term_sizes", "frequencies", "gaps")


class PositionalIndex:
    """A positional index stored in a directory. Documents are keyed by ``segment`` and ``row``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._segments = spark.read.parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = _SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index the full ``text`` of every row into a new directory. Any ``doc_id`` is allowed."""
        sanitized = docs.select("doc_id", frames.sanitize_text().alias("text"))
        postings_schema = ", ".join(f"{name} binary" for name in _POSTING_COLUMNS)
        schema = f"doc_ids array<{sanitized.dtypes[0][1]}>, sizes array<bigint>, {postings_schema}"
        segments = frames.map_batches(
            sanitized, partial(_build_segments, segment_bytes), schema
        )
        frames.write_table(
            segments.withColumn("segment", monotonically_increasing_id()), folder
        )
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``row``, ``doc_id`` and ``n_words`` for every indexed document."""
        exploded = posexplode(arrays_zip("doc_ids", "sizes")).alias("row", "doc")
        documents = self._segments.select("segment", exploded).select(
            "segment", "row", "doc.*"
        )
        return documents.toDF("segment", "row", "doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = _QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Run a phrase search for ``items``, which has the columns ``item_id`` and ``text``.

        Each run of ``window`` words in an item is a phrase. If the item is shorter or no window is
        given, the whole item is one phrase; an item without words has none. A phrase matches at s if
        its i-th word is at position s + i. Each word may occur up to ``slop`` positions later.

        Returns ``segment``, ``row``, ``doc_id``, ``item_id`` and the zero-based word range from
        ``start`` to ``end`` (exclusive). Items are deduplicated, and overlapping matches of an item
        are merged into one row. Items are sent to all segments in blocks of ``block_bytes``.
        """
        if slop < 0 or window is not None and window < 1:
            raise ValueError("the window must be positive, and the slop not negative")
        items = items.select("item_id", frames.sanitize_text().alias("text")).distinct()
        total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        block_id = pmod(
            xxhash64("item_id", "text"), math.ceil(total_bytes / block_bytes)
        )
        blocks = items.groupBy(block_id).agg(
            collect_list(struct(*items.columns)).alias("items")
        )
        # The cross join pairs whole segments with whole query blocks, not individual texts.
        segment_queries = self._segments.crossJoin(
            frames.materialize(blocks.select("items"), "query-blocks")
        )
        schema = f"""
            segment bigint, row int, doc_id {dict(self.documents().dtypes)["doc_id"]},
            item_id {items.dtypes[0][1]}, start bigint, end bigint
        """
        return frames.map_batches(
            segment_queries, partial(_search, window, slop), schema
        )


def _extract_terms(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower_case=True)


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], segment_bytes):
            words = _extract_terms(batch["text"][chunk])
            encoded = words.strings().dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                np.uint32
            )
            terms, term_offsets = arrays.from_binaries(encoded.dictionary)
            list_offsets = np.array([0, chunk.stop - chunk.start])
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_lists(batch["doc_id"][chunk], list_offsets),
                    "sizes": arrays.to_lists(words.counts, list_offsets),
                    "terms": [terms.tobytes()],
                    "term_sizes": [
                        arrays.pack(np.diff(term_offsets).astype(np.uint32))
                    ],
                    "frequencies": [
                        arrays.pack(np.bincount(term_ids).astype(np.uint32))
                    ],
                    "gaps": [arrays.pack(np.diff(positions, prepend=np.uint32(0)))],
                }
            )


def _search(
    window: int | None, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record in batch.to_struct_array():
            segment = _Segment(record)
            items = record["items"].values
            item, start, end = segment.find(
                _extract_terms(items.field("text")), window, slop
            )
            row = np.searchsorted(segment.doc_offsets, start, "right") - 1
            yield pa.record_batch(
                {
                    "segment": pa.repeat(record["segment"], len(row)),
                    "row": row.astype(np.int32),
                    "doc_id": record["doc_ids"].values.take(row),
                    "item_id": items.field("item_id").take(item),
                    "start": start - segment.doc_offsets[row],
                    "end": end - segment.doc_offsets[row],
                }
            )


class _Segment:
    """A decoded segment, with all posting lists in one sorted array of ``term_id << 32 | position``."""

    def __init__(self, record: pa.StructScalar):
        terms, *packed = (record[name].as_py() for name in _POSTING_COLUMNS)
        term_sizes, frequencies, gaps = (
            arrays.unpack(part, np.uint32) for part in packed
        )
        term_bytes = np.frombuffer(terms, np.uint8)
        self.doc_offsets = arrays.sizes_to_offsets(record["sizes"].values.to_numpy())
        self._terms = arrays.to_binaries(
            term_bytes, arrays.sizes_to_offsets(term_sizes)
        )
        self._list_offsets = arrays.sizes_to_offsets(frequencies)
        postings = arrays.offsets_to_group_ids(self._list_offsets) << 32 | gaps.cumsum(
            dtype=np.uint32
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def find(self, words: Words, window: int | None, slop: int) -> np.ndarray:
        """Return a (3, n) array of each match's item index and segment-relative start and end."""
        term_indices = pc.index_in(words.strings().cast(pa.binary()), self._terms)
        terms = term_indices.fill_null(-1).to_numpy().astype(np.int64)
        widths = words.counts if window is None else np.minimum(words.counts, window)
        n_phrases = (words.counts - widths + 1) * (widths > 0)
        items = arrays.offsets_to_group_ids(arrays.sizes_to_offsets(n_phrases))
        starts = arrays.concat_ranges(words.offsets[:-1], n_phrases)
        cum_missing = arrays.sizes_to_offsets(terms < 0)
        has_all_terms = cum_missing[starts] == cum_missing[starts + widths[items]]
        items = items[has_all_terms]
        starts = starts[has_all_terms]

        # Sort each phrase's terms by ascending frequency, keeping their offsets within the phrase.
        bounds = arrays.sizes_to_offsets(widths[items])
        term_offsets = arrays.concat_ranges(0, widths[items])
        terms = terms[arrays.concat_ranges(starts, widths[items])]
        frequencies = np.diff(self._list_offsets)[terms]
        order = np.argsort(arrays.offsets_to_group_ids(bounds) << 32 | frequencies)
        terms = terms[order]
        term_offsets = term_offsets[order]
        min_frequencies = frequencies[order[bounds[:-1]]]

        matches = [np.zeros((3, 0), np.int64)]
        for chunk in arrays.chunk_by_size(
            min_frequencies * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase, *span = self._intersect(
                terms, term_offsets, bounds[chunk.start : chunk.stop + 1], slop
            )
            matches.append(_merge_overlapping_spans(items[chunk][phrase], *span))
        return _merge_overlapping_spans(*np.concatenate(matches, axis=1))

    def _intersect(
        self, terms: np.ndarray, term_offsets: np.ndarray, bounds: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's rarest term, then filter by its other terms."""
        list_starts = self._list_offsets[terms[bounds[:-1]]]
        list_sizes = self._list_offsets[terms[bounds[:-1]] + 1] - list_starts
        phrase = arrays.offsets_to_group_ids(
            arrays.sizes_to_offsets(list_sizes * (slop + 1))
        )
        anchor = np.repeat(
            self._postings[arrays.concat_ranges(list_starts, list_sizes)] % 2**32,
            slop + 1,
        )
        start = (
            anchor - term_offsets[bounds[phrase]] - np.arange(len(anchor)) % (slop + 1)
        )
        row = np.searchsorted(self.doc_offsets, anchor, "right") - 1

        # Use each term's first position within the slop. For the rarest term it may precede the anchor.
        candidates = np.array([phrase, start, row, anchor, np.zeros_like(anchor)])
        matches, step = [], 0
        while candidates.size:
            is_done = bounds[candidates[0]] + step == bounds[candidates[0] + 1]
            matches.append(candidates[:, is_done])
            phrase, start, row, first, last = candidates[:, ~is_done]
            term_key = terms[bounds[phrase] + step] << 32
            expected_pos = start + term_offsets[bounds[phrase] + step]
            search_key = term_key + np.maximum(expected_pos, self.doc_offsets[row])
            position = (
                self._postings[np.searchsorted(self._postings, search_key)] - term_key
            )
            is_match = (position <= expected_pos + slop) & (
                position < self.doc_offsets[row + 1]
            )
            span = np.minimum(first, position), np.maximum(last, position)
            candidates = np.array([phrase, start, row, *span])[:, is_match]
            step = step + 1
        phrase, _, _, first, last = np.concatenate(matches, axis=1)
        return phrase, first, last + 1


def _merge_overlapping_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts = np.sort(items << 32 | starts)
    ends = np.sort(items << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.array([starts >> 32, starts % 2**32, ends % 2**32])
