"""Quality filters that compare each document with per-language profiles of the corpus.

Prose in a given language has a stable distribution of character classes and common words. All-caps
text, tables, markup and keyword lists do not, so they are far from every language profile by
Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from sensorloom.llm import arrays, frames
from sensorloom.llm.texts import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Words,
    chunk_by_bytes,
    to_code_points,
    hash_strings,
    map_characters,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "newline",
    "stop",
    "symbol",
    "other",
)
_LETTER, _CAPITAL, _DIGIT, _SPACE, _NEWLINE, _STOP, _SYMBOL, _OTHER = range(
    len(CHARACTER_CLASSES)
)

# Characters that are typical of markup and spam.
_SYMBOLS = "#*$%&|<>"

_WINDOW_WORDS = 5
_MAX_LANGUAGES = 1000

# Word counts are pre-aggregated over batches of this size before the shuffle.
_COUNT_BATCH_BYTES = 2**25

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double,
    word_distance double
"""


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word counts. The last word count is all other words."""

    lang: str | None
    class_counts: tuple[int, ...]
    common_words: tuple[str, ...]
    word_counts: tuple[int, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    A distance check is skipped if its sample size is below ``min_judged_chars`` or
    ``min_judged_words``. Even above that, a sample of size n over k bins diverges from its source
    distribution by about (k - 1) / (8 n ln 2) bits, so ``noise_factor`` times this sampling noise
    is added to the squared distance threshold.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_judged_chars: int = 200
    min_judged_words: int = 30
    noise_factor: float = 2.0


def fit_language_profiles(
    docs: DataFrame, common_words: int = 32
) -> list[LanguageProfile]:
    """Build a profile of character class and word counts for each ``lang``.

    Documents with a null language get their own profile. Words are runs of letters and digits,
    with A to Z lowercased; frequency ties are broken by sort order. Raises ``ValueError`` for more
    than 1000 languages, which bounds the data collected to the driver.
    """
    texts_df = docs.select(
        col("lang").cast("string"), frames.sanitize_text().alias("text")
    )
    partial_counts = frames.map_batches(
        texts_df,
        _count_classes_and_words,
        "lang string, kind tinyint, entry string, n bigint",
    )
    counts = partial_counts.groupBy("lang", "kind", "entry").agg(F.sum("n").alias("n"))
    # Each task shuffles only its local top-k entries, so no task receives a whole language.
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "entry")
    )
    top_k = max(common_words, len(CHARACTER_CLASSES) + 1)
    top_counts = counts.withColumn("rank", rank).filter(col("rank") <= top_k)
    entries = sort_array(collect_list(struct("kind", "rank", "entry", "n")))
    languages = (
        top_counts.groupBy("lang").agg(entries).orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MAX_LANGUAGES} values")

    profiles = []
    for lang, lang_entries in languages:
        totals = {row["entry"]: row["n"] for row in lang_entries if not row["kind"]}
        words = {row["entry"]: row["n"] for row in lang_entries if row["kind"]}
        words = dict(list(words.items())[:common_words])
        word_counts = (*words.values(), totals["word"] - sum(words.values()))
        class_counts = tuple(totals[name] for name in CHARACTER_CLASSES)
        profiles.append(LanguageProfile(lang, class_counts, tuple(words), word_counts))
    return [profile for profile in profiles if profile.common_words]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each full ``text`` and the ``kept`` flag, without a shuffle.

    - ``n_words``, ``word_chars``: the number of words, split on ASCII whitespace, and their total
      length in code points.
    - ``n_symbols``: the number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in 5-grams that occur more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words. Null and empty texts
      therefore fail, with zero counts.
    - ``nearest_lang``, ``char_distance``, ``word_distance``: the profile with the smallest sum of
      the two distances, or the first on a tie. The document's own ``lang`` is ignored. A distance
      is null if its histogram is empty or there are no profiles, and then never causes rejection.
    - ``kept``: the base checks pass and both distances are within the thresholds.
    """
    spark = docs.sparkSession
    evaluator = frames.BroadcastObject(spark, _QualityEvaluator(profiles, thresholds))
    metrics_udf = frames.make_chunked_udf(
        spark, lambda texts: evaluator.value.measure(texts), _METRICS_SCHEMA
    )
    return frames.with_struct_fields(docs, metrics_udf(frames.sanitize_text()))


def jensen_shannon_distance(counts: np.ndarray, reference: Sequence[int]) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of counts from the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.divide(reference, sum(reference))
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _character_class(character: str) -> int:
    if character in _SYMBOLS:
        return _SYMBOL
    if character in WHITESPACE.decode():
        return _NEWLINE if character == "\n" else _SPACE
    category = unicodedata.category(character)
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _STOP}.get(
        category[0], _OTHER
    )


def _class_histograms(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    classes = map_characters(code_points, _character_class, np.uint8)
    return arrays.bincount_by_group(classes, offsets, len(CHARACTER_CLASSES))


def _extract_words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower_case=True)


def _count_classes_and_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield class and word totals (kind 0) and per-word counts (kind 1) by batch and language."""
    for batch in arrays.coalesce_batches(batches, _COUNT_BATCH_BYTES):
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for index, lang in enumerate(langs.dictionary):
            texts = batch["text"].filter(pc.equal(langs.indices, index))
            chunks = [texts[rows] for rows in chunk_by_bytes(texts)]
            class_counts = sum(_class_histograms(chunk).sum(axis=0) for chunk in chunks)
            words = pa.chunked_array(
                [_extract_words(chunk).strings() for chunk in chunks]
            )
            totals = pa.array([*CHARACTER_CLASSES, "word"]), pa.array(
                [*class_counts, len(words)]
            )
            for kind, (entries, counts) in enumerate(
                [totals, words.value_counts().flatten()]
            ):
                labels = [
                    pa.repeat(x, len(entries))
                    for x in (lang, pa.scalar(kind, pa.int8()))
                ]
                yield pa.record_batch(
                    [*labels, entries, counts], ["lang", "kind", "entry", "n"]
                )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim(flat_lines, WHITESPACE.decode())), 0
    )
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = flat_lines.dictionary_encode().indices.filter(has_word).to_numpy()
    pairs = np.sort(rows << 32 | line_ids)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles, offsets = words.shingles(_WINDOW_WORDS)
    keys = shingles + arrays.offsets_to_group_ids(offsets).view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = order[np.concatenate([duplicates, duplicates + 1])]
    rows = np.searchsorted(offsets, repeated, "right") - 1
    first_words = repeated - offsets[rows] + words.offsets[rows]
    is_covered = np.zeros(words.offsets[-1], bool)
    for shift in range(_WINDOW_WORDS):
        is_covered[first_words + shift] = True
    return arrays.sum_by_group(is_covered, words.offsets)


class _QualityEvaluator:
    def __init__(
        self, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
    ):
        self._references = profiles
        self._limits = thresholds
        vocabulary = sorted(
            {word for profile in profiles for word in profile.common_words}
        )
        self._bins = {word: index for index, word in enumerate(vocabulary, 1)}
        hashes = hash_strings(pa.array(vocabulary, pa.string()))
        self._table = arrays.KeyTable.of(hashes, np.arange(len(vocabulary)))

    def measure(self, texts: pa.Array) -> pa.StructArray:
        thresholds = self._limits
        words = Words.of(texts, WHITESPACE)
        class_counts = _class_histograms(texts)
        repeat_counts = _count_repeated_words(words)
        is_repetitive = (
            100 * repeat_counts > thresholds.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | is_repetitive
        is_outlier, nearest = self._compare(texts, class_counts)
        return arrays.to_structs(
            n_words=words.counts,
            word_chars=class_counts.sum(axis=1)
            - class_counts[:, _SPACE]
            - class_counts[:, _NEWLINE],
            n_symbols=class_counts[:, _SYMBOL],
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & ~is_outlier,
            **dict(zip(("nearest_lang", "char_distance", "word_distance"), nearest)),
        )

    def _compare(
        self, texts: pa.Array, class_counts: np.ndarray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return an outlier mask, and the language and distances of each text's nearest profile."""
        if not self._references:
            dtypes = pa.string(), pa.float64(), pa.float64()
            return np.zeros(len(texts), bool), [
                pa.nulls(len(texts), dtype) for dtype in dtypes
            ]

        words = _extract_words(texts)
        thresholds = self._limits
        bins = self._table.get(words.hashes()) + 1
        vocab_counts = arrays.bincount_by_group(
            bins, words.offsets, len(self._bins) + 1
        )
        distances = np.empty((len(texts), len(self._references), 2))
        for index, profile in enumerate(self._references):
            common_counts = vocab_counts[
                :, [self._bins[word] for word in profile.common_words]
            ]
            word_counts = np.column_stack(
                [common_counts, words.counts - common_counts.sum(axis=1)]
            )
            distances[:, index, 0] = jensen_shannon_distance(
                class_counts, profile.class_counts
            )
            distances[:, index, 1] = jensen_shannon_distance(
                word_counts, profile.word_counts
            )
        nearest = distances.sum(axis=2).argmin(axis=1)
        distances = distances[np.arange(len(texts)), nearest]

        sample_sizes = np.column_stack([class_counts.sum(axis=1), words.counts])
        n_bins = np.array(
            [(len(p.class_counts), len(p.word_counts)) for p in self._references]
        )
        noise = (n_bins[nearest] - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
        max_divergence = np.square(
            [thresholds.max_char_distance, thresholds.max_word_distance]
        )
        has_min_samples = sample_sizes >= (
            thresholds.min_judged_chars,
            thresholds.min_judged_words,
        )
        is_outlier = has_min_samples & (
            distances**2 > max_divergence + thresholds.noise_factor * noise
        )
        langs = pa.array([profile.lang for profile in self._references], pa.string())
        distance_cols = [
            pa.array(distances[:, i], mask=sample_sizes[:, i] == 0) for i in (0, 1)
        ]
        return is_outlier.any(axis=1), [langs.take(nearest), *distance_cols]
