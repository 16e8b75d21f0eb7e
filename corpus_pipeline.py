"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Every
stage except the last preserves its input columns, regardless of their names. IDs may be null or
duplicated, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sensorloom.llm import frames
from sensorloom.llm.decontamination import drop_contaminated
from sensorloom.llm.jaccard_join import JaccardJoin
from sensorloom.llm.jobs import PIECE_MODEL, read_table
from sensorloom.llm.language_id import fit_language_model, filter_by_language_score
from sensorloom.llm.merge_dropout import encode_pieces
from sensorloom.llm.secret_ledger import ScanLedger, redact
from sensorloom.scratch import passing_scratch, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no dominant language.

    The model is trained on rows with a ``lang`` label. If there are none, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per cluster of exact or near duplicates. Blank texts are kept."""
    return JaccardJoin(docs).one_per_class()


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    secrets_col = frames.temp_column_name()
    scanned = ScanLedger(spark, scratch_path(spark, "ledger")).find_secrets(
        docs, secrets_col
    )
    redacted = scanned.withColumn("text", redact(col("text"), col(secrets_col)))
    n_chars = when(size(secrets_col) > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(secrets_col)


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, ``n_pieces`` and ``lossless``. Nulls yield no tokens."""
    return encode_pieces(docs, frames.resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as input to the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with passing_scratch():
            frames.write_table(stage(spark, docs, sf_dir), output_path)
        docs = spark.read.parquet(output_path)
    return docs
