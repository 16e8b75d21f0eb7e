"""Word-level language identification, with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word using affix, character n-gram and
lexicon features, and each language switch using a learned transition weight. A word is a
lowercased run of letters and their combining marks. The predicted language of a text is the one
with the highest expected word count.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, greatest, lit, pmod, struct, xxhash64

from sensorloom.llm import arrays, frames
from sensorloom.llm.crf import ChainPosterior
from sensorloom.llm.texts import to_code_points, hash_spans, map_characters
from sensorloom.session import get_shuffle_partitions

UNDETERMINED = "und"

_PREDICTION_SCHEMA = """
    lang_pred string, score double,
    lang_spans array<struct<start: bigint, end: bigint, lang: string>>
"""

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_COMBINING_MARK_FLAG = 2**21

_LEXICON_MIN_COUNT = 3
_LEXICON_MIN_SHARE = 0.8
_MEAN_PASSAGE_WORDS = 16
_CHAIN_WORDS = 64
_LEARNING_RATE = 0.3
_PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. ``weights`` has one row per hashed feature and one column per language."""

    languages: tuple[str, ...]
    lexicon: arrays.KeyTable
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``identify_languages`` for a batch of texts."""
        words = _TokenizedTexts(texts if self.languages else pa.repeat("", len(texts)))
        scores = (
            _Features(words, self.lexicon)
            .scores(self.weights)
            .take(words.types, axis=0)
        )
        marginals = ChainPosterior(scores, self.transitions, words.offsets).marginals()
        counts = np.diff(words.offsets)
        labels = marginals.argmax(axis=1)
        shares = (
            arrays.sum_by_group(marginals, words.offsets, float)
            / np.maximum(counts, 1)[:, None]
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_ids = arrays.offsets_to_group_ids(words.offsets)
        run_offsets = arrays.find_run_offsets(text_ids, labels)
        text_starts = words.text_starts[text_ids[run_offsets[:-1]]]
        spans = arrays.to_structs(
            start=words.starts[run_offsets[:-1]] - text_starts,
            end=words.ends[run_offsets[1:] - 1] - text_starts,
            lang=lang_codes.take(labels[run_offsets[:-1]]),
        )
        return arrays.to_structs(
            lang_pred=lang_codes.take(
                np.where(counts > 0, shares.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(shares.max(axis=1), 1),
            lang_spans=arrays.to_lists(
                spans, np.searchsorted(run_offsets, words.offsets)
            ),
        )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 1200,
    passage_chars: int = 400,
    steps: int = 30,
) -> LanguageModel:
    """Train a model on a bounded sample of the ``text`` and ``lang`` columns.

    The sample contains at most ``max_documents`` distinct texts, balanced across languages where
    the data allows. Each text contributes one passage of at most ``passage_chars`` characters.
    Texts and passage offsets are both chosen by hashing the text, so row order and duplicate rows
    do not affect the result. Rows with a null language or no letters are dropped; if none remain,
    the model has no languages.

    Words inherit their document's label. Runs of words are shuffled and concatenated into
    synthetic code-switched sequences, whose conditional likelihood is optimized with ``steps``
    iterations of AdaGrad.
    """
    sample = _sample_passages(docs, max_documents, passage_chars)
    langs = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(langs.dictionary.to_pylist())
    words = _TokenizedTexts(sample["passage"].combine_chunks())
    labels = langs.indices.to_numpy()[arrays.offsets_to_group_ids(words.offsets)]
    lexicon = _build_lexicon(words, labels, max(len(languages), 1))
    order = _shuffle_index_runs(len(labels))
    features = _Features(words, lexicon)
    params = _train(
        features, words.types[order], labels[order], max(len(languages), 1), steps
    )
    return LanguageModel(languages, lexicon, *params)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, based only on the full ``text``.

    The score is the expected fraction of words in the predicted language; ties are broken by
    language sort order. Each span is a run of words with the same most likely ``lang``, given as
    code point offsets from ``start`` (inclusive) to ``end`` (exclusive). Null texts and texts with
    no letters get ``und``, score 0 and no spans, as do all texts if the model has no languages.
    Does not trigger a shuffle.
    """
    spark = docs.sparkSession
    model_bc = frames.BroadcastObject(spark, model)
    label_udf = frames.make_chunked_udf(
        spark, lambda texts: model_bc.value.label(texts), _PREDICTION_SCHEMA
    )
    return frames.with_struct_fields(docs, label_udf(frames.sanitize_text()))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return, unchanged, the rows that score at least ``min_score`` for a known language.

    The default keeps any bilingual text and drops texts with no dominant language.
    """
    row_col = frames.temp_column_name()
    wrapped_df = docs.select(struct("*").alias(row_col), "text")
    meets_threshold = (F.size("lang_spans") > 0) & (col("score") >= min_score)
    return (
        identify_languages(wrapped_df, model)
        .filter(meets_threshold)
        .select(f"{row_col}.*")
    )


def _sample_passages(
    docs: DataFrame, max_documents: int, passage_chars: int
) -> pa.Table:
    text = col("text")
    texts_df = docs.select(
        col("lang").cast("string"), frames.sanitize_text().alias("text")
    )
    max_offset = greatest(F.length(text) - passage_chars, lit(0))
    start = pmod(crc32(text), max_offset + 1).cast("int") + 1
    passages_df = texts_df.filter(
        col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        "lang",
        xxhash64(text).alias("draw"),
        text.substr(start, lit(passage_chars)).alias("passage"),
    )
    # Tree-reduce the top rows of each partition, so no task has to process an entire language.
    select_candidates = partial(_select_sample_candidates, max_documents)
    partition_counts = [get_shuffle_partitions(docs.sparkSession)]
    while partition_counts[-1] > 1:
        partition_counts.append(math.isqrt(partition_counts[-1]))
    for n_partitions in partition_counts:
        passages_df = frames.map_batches(
            passages_df, select_candidates, passages_df.schema
        ).repartition(n_partitions)
    return frames.map_batches(
        passages_df, select_candidates, passages_df.schema
    ).toArrow()


def _select_sample_candidates(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select up to ``size`` distinct rows, round-robin across languages by ascending ``draw``."""
    selected = []
    sort_keys = [("lang", "ascending"), ("draw", "ascending")]
    for batch in batches:
        rows = pa.concat_batches([*selected, batch]).sort_by(sort_keys)
        lang_ids = rows["lang"].dictionary_encode().indices.to_numpy()
        distinct_idx = arrays.find_run_offsets(lang_ids, rows["draw"].to_numpy())[:-1]
        ranks = arrays.concat_ranges(0, np.bincount(lang_ids[distinct_idx]))
        selected = [rows.take(distinct_idx[np.argsort(ranks, kind="stable")[:size]])]
    yield from selected


def _letter_code(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return ord(character.lower()[0])
    return ord(character) | _COMBINING_MARK_FLAG if category == "M" else 0


class _TokenizedTexts:
    """Texts split into words. Identical words share a *type*, an index into ``type_hashes``."""

    def __init__(self, texts: pa.Array):
        code_points, text_offsets = to_code_points(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.letters = map_characters(code_points, _letter_code, np.uint32)
        boundaries = np.flatnonzero(np.diff(self.letters > 0, prepend=False))
        mark_offsets = np.searchsorted(
            np.flatnonzero(self.letters >= _COMBINING_MARK_FLAG), boundaries
        )
        has_letter = np.diff(mark_offsets)[::2] < np.diff(boundaries)[::2]
        self.starts = boundaries[0::2][has_letter]
        self.ends = boundaries[1::2][has_letter]
        self.text_starts = text_offsets[:-1]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        hashes = hash_spans(self.letters.view(np.uint8), 4 * self.starts, 4 * self.ends)
        self.type_hashes, self.types = np.unique(hashes, return_inverse=True)
        self.examples = np.empty(len(self.type_hashes), np.int64)
        self.examples[self.types] = np.arange(len(hashes))


class _Features:
    """Hashed character- and word-level features of each word type, as weight matrix row indices."""

    def __init__(self, words: _TokenizedTexts, lexicon: arrays.KeyTable):
        starts = words.starts[words.examples]
        sizes = words.ends[words.examples] - starts
        # Each word is preceded by a zero, which also terminates the previous word.
        letters = words.letters[arrays.concat_ranges(starts - 1, sizes + 1)].astype(
            np.uint64
        )
        self._offsets = arrays.sizes_to_offsets(sizes + 1)
        self._ngrams = []
        self._of_words = [
            _hash_feature(0, lexicon.get(words.type_hashes).astype(np.uint64))
        ]
        ngrams = letters
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            prefixes = ngrams[self._offsets[:-1] + 1]
            suffixes = ngrams[self._offsets[1:] - np.minimum(length, sizes)]
            self._ngrams.append(_hash_feature(3 * length, ngrams))
            self._of_words += [
                _hash_feature(3 * length + 1, prefixes),
                _hash_feature(3 * length + 2, suffixes),
            ]
            ngrams = letters + np.roll(ngrams * (letters > 0), -1) * arrays.GOLDEN_GAMMA

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each word type for each language."""
        char_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self._ngrams
        )
        word_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self._of_words
        )
        return (
            arrays.sum_by_group(char_scores, self._offsets, weights.dtype) + word_scores
        )

    def spread(self, type_values: np.ndarray) -> np.ndarray:
        """For each hashed feature, sum ``type_values`` over the word types that contain it."""
        char_values = np.repeat(type_values, np.diff(self._offsets))
        contributions = [(feature_ids, char_values) for feature_ids in self._ngrams]
        contributions += [(feature_ids, type_values) for feature_ids in self._of_words]
        return sum(
            np.bincount(feature_ids, values, 2**_FEATURE_BITS)
            for feature_ids, values in contributions
        )


def _hash_feature(template_id: int, values: np.ndarray) -> np.ndarray:
    multiplier = arrays.mix64(np.array([template_id + 1], np.uint64)) | 1
    return ((values + 2) * multiplier >> (64 - _FEATURE_BITS)).view(np.int64)


def _build_lexicon(
    words: _TokenizedTexts, labels: np.ndarray, n_languages: int
) -> arrays.KeyTable:
    """Map each frequent word to its dominant language, or to ``n_languages`` if it has none."""
    counts = np.zeros((len(words.type_hashes), n_languages), np.int64)
    np.add.at(counts, (words.types, labels), 1)
    totals = counts.sum(axis=1)
    has_dominant_lang = counts.max(axis=1) >= _LEXICON_MIN_SHARE * totals
    dominant_langs = np.where(has_dominant_lang, counts.argmax(axis=1), n_languages)
    is_frequent = totals >= _LEXICON_MIN_COUNT
    return arrays.KeyTable.of(
        words.type_hashes[is_frequent], dominant_langs[is_frequent]
    )


def _shuffle_index_runs(size: int) -> np.ndarray:
    """Permute ``range(size)`` by splitting it into random-length runs and shuffling the runs."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(size) < 1 / _MEAN_PASSAGE_WORDS)
    return np.argsort(rng.random(size + 1)[run_ids], kind="stable")


def _train(
    features: _Features,
    types: np.ndarray,
    labels: np.ndarray,
    n_languages: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the CRF's feature and transition weights with AdaGrad.

    The gradient is observed minus expected counts, with a Gaussian prior (L2 regularization).
    """
    offsets = np.append(np.arange(0, len(labels), _CHAIN_WORDS), len(labels))
    observed = np.eye(n_languages)[labels]
    is_same_chain = np.arange(1, len(labels)) % _CHAIN_WORDS > 0
    observed_transitions = observed[:-1][is_same_chain].T @ observed[1:][is_same_chain]

    weights = np.zeros((2**_FEATURE_BITS, n_languages), np.float32)
    transitions = np.zeros((n_languages, n_languages), np.float32)
    squared_grad_sums = np.ones_like(weights), np.ones_like(transitions)
    for _ in range(steps):
        posterior = ChainPosterior(
            features.scores(weights)[types], transitions, offsets
        )
        residuals = (observed - posterior.marginals()).T
        gradients = (
            np.column_stack(
                [
                    features.spread(np.bincount(types, residual))
                    for residual in residuals
                ]
            ),
            observed_transitions - posterior.expected_transitions(),
        )
        for params, gradient, squared_grad_sum in zip(
            (weights, transitions), gradients, squared_grad_sums
        ):
            gradient = gradient - _PRIOR_PRECISION * params
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions
