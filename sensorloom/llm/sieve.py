"""Joins on digests that use a Bloom filter to avoid shuffling unmatched texts.

A digest table grows with the corpus, so it cannot be broadcast, and a plain join would shuffle
every text. A Bloom filter of bounded size is broadcast instead. Rows that it rules out stay in
their input partitions, and only candidate matches go through an exact join. Results are exact at
any size.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sensorloom.llm import frames
from sensorloom.operators.broadcasting import broadcast_limit

# Size of one block as a broadcast table row. Within the default 64 MiB limit, a filter of 33
# million digests rules out 97 percent of unmatched rows; that rate drops as more are added.
_BLOCK_BYTES = 128
_BLOCK_WORDS = 8
_DIGESTS_PER_BLOCK = 32


class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) of a materialized table's digests.

    Each digest hashes to one block and sets one bit in each of that block's words.
    """

    def __init__(self, df: DataFrame, digest: str = "digest"):
        max_blocks = broadcast_limit(df.sparkSession) // _BLOCK_BYTES
        self.n_blocks = max(
            min(math.ceil(df.count() / _DIGESTS_PER_BLOCK), max_blocks), 1
        )
        self._blocks = df.groupBy(self._block_of(digest)).agg(
            *map(bit_or, _bits(digest))
        )

    def split(
        self, df: DataFrame, digest: str = "digest"
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows by digest into candidate matches and definite non-matches."""
        block_col, *word_cols = (
            frames.temp_column_name() for _ in self._blocks.columns
        )
        blocks = broadcast(self._blocks.toDF(block_col, *word_cols))
        joined = df.join(blocks, self._block_of(digest) == col(block_col), "left")
        bit_checks = (
            col(word).bitwiseAND(bit) != 0
            for word, bit in zip(word_cols, _bits(digest))
        )
        is_candidate = coalesce(reduce(operator.and_, bit_checks), lit(False))
        candidates = joined.filter(is_candidate)
        unmatched = joined.filter(~is_candidate)
        return candidates.drop(block_col, *word_cols), unmatched.drop(
            block_col, *word_cols
        )

    def _block_of(self, digest: str) -> Column:
        return pmod(xxhash64(digest), self.n_blocks)


def join_texts(digests_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized table that has one row per ``digest``.

    Each task deduplicates before the shuffle, so a heavily duplicated text is not a hot key.
    """
    texts = docs.select(
        frames.text_digest().alias("digest"), frames.sanitize_text().alias("text")
    )
    candidates, _ = BloomFilter(digests_df).split(texts)
    return candidates.dropDuplicates(["digest"]).join(digests_df, "digest")


def select_one_per_digest(
    df: DataFrame, digest: Column, digests_df: DataFrame
) -> DataFrame:
    """Return one unchanged row of ``df`` per matching digest in the materialized ``digests_df``."""
    join_key = frames.temp_column_name()
    candidates, _ = BloomFilter(digests_df).split(
        df.withColumn(join_key, digest), join_key
    )
    keys = digests_df.select(col("digest").alias(join_key))
    return (
        candidates.dropDuplicates([join_key])
        .join(keys, join_key, "left_semi")
        .drop(join_key)
    )


def anti_join_by_digest(
    df: DataFrame, digest: Column, excluded_df: DataFrame, every: DataFrame
) -> DataFrame:
    """Return the unchanged rows whose ``digest`` is not in the materialized ``excluded_df``.

    ``every`` is a narrow table with the digests of all rows. It identifies the Bloom filter's false
    positives, so that only those are fetched and the excluded rows need not be shuffled either.
    """
    join_key = frames.temp_column_name()
    bloom_filter = BloomFilter(excluded_df)
    candidate_digests, _ = bloom_filter.split(every.select("digest"))
    false_positives = candidate_digests.distinct().join(
        excluded_df, "digest", "left_anti"
    )
    false_positives = frames.materialize_for_join(false_positives, "innocent")
    candidates, unmatched = bloom_filter.split(
        df.withColumn(join_key, digest), join_key
    )
    to_recheck, _ = BloomFilter(false_positives).split(candidates, join_key)
    false_positive_rows = to_recheck.join(
        false_positives.toDF(join_key), join_key, "left_semi"
    )
    return unmatched.drop(join_key).union(false_positive_rows.drop(join_key))


def lookup_by_digest(
    df: DataFrame, digest: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join the materialized ``lookup_df`` on digest and add its ``value`` as ``output_col``."""
    join_key = frames.temp_column_name()
    value_col = frames.temp_column_name()
    candidates, unmatched = BloomFilter(lookup_df).split(
        df.withColumn(join_key, digest), join_key
    )
    # Nothing depends on this join's output partitioning, so Spark can split skewed partitions.
    joined = candidates.join(
        lookup_df.select("digest", "value").toDF(join_key, value_col), join_key, "left"
    )
    result = joined.drop(join_key).union(
        unmatched.drop(join_key).withColumn(value_col, lit(None))
    )
    return result.withColumn(output_col, col(value_col)).drop(value_col)


def _bits(digest: str) -> list[Column]:
    """Return a single-bit mask per block word, each positioned by six bits of a second hash."""
    bit_hash = xxhash64(lit(1), digest)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(bit_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
