"""On-disk storage for a tokenized corpus, Huffman-encoded using corpus-wide token counts.

A store is a folder with two tables. Both are Parquet, so Spark's commit protocol applies to them:

- ``code``: the codebook, which lists each used ``token_id`` with its ``count`` and ``code_bits``.
- ``tokens/shard=N``: the documents, sorted by ``doc_id`` within and across shards. Each has
  ``start`` (its token offset in the corpus), ``n_tokens``, and the ``bits`` and
  ``checkpoints`` described in ``huffman``.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from sensorloom.llm import arrays, frames
from sensorloom.llm.byte_bpe import ByteBpe
from sensorloom.llm.huffman import BLOCK_SYMBOLS, CanonicalCode, compute_code_lengths
from sensorloom.operators.folds import sum_aggregator
from sensorloom.operators.slicing import SLICE, WindowFrame, Slicing
from sensorloom.session import get_shuffle_partitions

# Approximate maximum number of tokens per shard (about 150 MB).
_SHARD_TOKENS = 2**27

_CODEBOOK_SCHEMA = "token_id int, count bigint, code_bits int"
_TOKENIZED_SCHEMA = (
    "ids binary, n_tokens bigint, tally array<struct<token_id: int, n: bigint>>"
)
_ENCODED_SCHEMA = "bits binary, checkpoints array<bigint>"
_DOCUMENT_SCHEMA = (
    f"doc_id bigint, start bigint, n_tokens bigint, {_ENCODED_SCHEMA}, shard int"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write a token store to a new folder.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last, ties on
    ``doc_id`` are broken by a hash of the tokens, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = ByteBpe(tokenizer_file)
    if not 0 <= end_id < tokenizer.vocabulary_size:
        raise ValueError(f"the tokenizer has no id {end_id}")
    tokenized = frames.materialize(_tokenize(docs, tokenizer, end_id), "token-ids")

    # This collects at most one row per token id in the vocabulary.
    totals = (
        tokenized.select(inline("tally")).groupBy("token_id").agg(F.sum("n")).toArrow()
    )
    counts = np.zeros(tokenizer.vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    code_lengths = compute_code_lengths(counts, max_code_bits)
    used_ids = np.flatnonzero(counts)
    codebook = pa.table(
        {
            "token_id": used_ids,
            "count": counts[used_ids],
            "code_bits": code_lengths[used_ids],
        }
    )
    frames.write_table(
        spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(1), f"{folder}/code"
    )

    # Encode before sorting so that only compressed documents are shuffled.
    codec = frames.BroadcastObject(spark, CanonicalCode(code_lengths))
    id_type = tokenizer.id_type
    encode_udf = frames.make_chunked_udf(
        spark,
        lambda ids: codec.value.encode(*arrays.from_binaries(ids, id_type)),
        _ENCODED_SCHEMA,
    )
    target_shards = max(
        int(counts.sum()) // _SHARD_TOKENS + 1, get_shuffle_partitions(spark)
    )
    shards = Slicing.of(
        tokenized, [], ["lacks_id", "id_or_zero", "content", "serial"], target_shards
    )
    encoded = frames.with_struct_fields(tokenized, encode_udf("ids")).drop(
        "ids", "tally"
    )
    with_offsets = shards.scan(
        encoded, start=(sum_aggregator("n_tokens"), WindowFrame.BEFORE)
    )
    documents = with_offsets.select(
        "doc_id",
        zeroifnull("start").alias("start"),
        "n_tokens",
        "bits",
        "checkpoints",
        col(SLICE).alias("shard"),
    )
    sorted_docs = documents.sortWithinPartitions("shard", "start")
    frames.write_table(
        sorted_docs, f"{folder}/tokens", partitionBy="shard", compression="none"
    )


def read_token_store(
    spark: SparkSession, folder: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Decode the token ids at corpus offsets ``[start, end)``, or the whole corpus by default.

    Returns one row per document in the range, with its ``doc_id`` and the ``start``, ``n_tokens``
    and ``ids`` of the overlapping part. The ids are packed into one binary value as little-endian
    uint32. Files outside the range are skipped using Parquet statistics, and blocks using
    checkpoints.
    """
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{folder}/code").toArrow()
    used_ids = codebook["token_id"].to_numpy()
    code_lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    code_lengths[used_ids] = codebook["code_bits"].to_numpy()
    codec = frames.BroadcastObject(spark, CanonicalCode(code_lengths))

    def decode(
        bits: pa.Array, checkpoints: pa.Array, n_skip: pa.Array, n_take: pa.Array
    ):
        n_skip = n_skip.to_numpy()
        n_take = n_take.to_numpy()
        ids = codec.value.decode(bits, checkpoints, n_skip + n_take).astype(
            "<u4", copy=False
        )
        if n_skip.any():
            ids = ids[
                arrays.concat_ranges(
                    arrays.sizes_to_offsets(n_skip + n_take)[:-1] + n_skip, n_take
                )
            ]
        return arrays.to_binaries(ids, arrays.sizes_to_offsets(n_take))

    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{folder}/tokens")
    local_start = greatest(start - col("start"), lit(0))
    local_end = col("n_tokens")
    if end is not None:
        documents = documents.filter(col("start") < end)
        local_end = least(end - col("start"), local_end)
    first_block = floor(local_start / BLOCK_SYMBOLS)
    block_checkpoints = F.slice(
        "checkpoints", first_block + 1, ceil(local_end / BLOCK_SYMBOLS) - first_block
    )
    decode_udf = frames.make_chunked_udf(spark, decode, "binary")
    ids = decode_udf(
        "bits", block_checkpoints, local_start % BLOCK_SYMBOLS, local_end - local_start
    )
    return documents.filter(local_start < local_end).select(
        "doc_id",
        (col("start") + local_start).alias("start"),
        (local_end - local_start).alias("n_tokens"),
        ids.alias("ids"),
    )


def _tokenize(docs: DataFrame, tokenizer: ByteBpe, end_id: int) -> DataFrame:
    """Return packed token ids and sort keys, with each chunk's token counts in its first row."""
    broadcast_tokenizer = frames.BroadcastObject(docs.sparkSession, tokenizer)

    def tokenize(texts: pa.Array) -> pa.StructArray:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = np.bincount(ids)
        used_ids = np.flatnonzero(counts)
        token_counts = arrays.to_structs(
            token_id=used_ids.astype(np.int32), n=counts[used_ids]
        )
        return arrays.to_structs(
            ids=arrays.to_binaries(ids, offsets),
            n_tokens=np.diff(offsets),
            tally=arrays.to_lists(token_counts, np.minimum(offsets, 1) * len(used_ids)),
        )

    tokens = frames.make_chunked_udf(docs.sparkSession, tokenize, _TOKENIZED_SCHEMA)(
        frames.sanitize_text()
    )
    tokenized = docs.select(col("doc_id").cast("bigint"), tokens.alias("tokens"))
    return tokenized.select(
        "doc_id",
        "tokens.*",
        col("doc_id").isNull().alias("lacks_id"),
        zeroifnull("doc_id").alias("id_or_zero"),
        xxhash64("tokens.ids").alias("content"),
        monotonically_increasing_id().alias("serial"),
    )
