"""Tests for Bloom filter joins against a plain Python reference. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from sensorloom.llm import frames, sieve
from sensorloom.llm.sieve import BloomFilter
from sensorloom.operators.broadcasting import BROADCAST_BYTES_SETTING
from sensorloom.session import preferring
from tests.llm.corpus import to_sorted_tuples, documents, make_numbered_documents

LISTED_TEXTS = {"", *(f"text {n}" for n in range(0, 900, 3))}
ROWS = [(n, f"text {n % 700}", None) for n in range(1000)] + [
    (None, None, None),
    (1, "x", ""),
] * 2


@pytest.fixture(params=["roomy", "overfull"])
def any_size(request, spark, monkeypatch):
    """Run with defaults, then simulate a huge corpus with a saturated filter and no broadcast joins."""
    settings = {}
    if request.param == "overfull":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        settings = {
            BROADCAST_BYTES_SETTING: "256",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    with preferring(spark, settings):
        yield


def digests(docs):
    return docs.select(frames.text_digest().alias("digest"))


def make_range_digests(spark, start: int, end: int):
    return digests(spark.range(start, end).toDF("text"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = make_range_digests(spark, 0, 20_000)
    bloom_filter = BloomFilter(members)
    assert bloom_filter.split(members)[1].isEmpty()
    false_positives, true_negatives = (
        df.count()
        for df in bloom_filter.split(make_range_digests(spark, 20_000, 70_000))
    )
    assert false_positives < 250 and false_positives + true_negatives == 50_000


def test_size_capped_bloom_filter_meets_expected_true_negative_rate(spark):
    with preferring(spark, {BROADCAST_BYTES_SETTING: "64000"}):
        capped_filter = BloomFilter(make_range_digests(spark, 0, 63 * 500))
    assert capped_filter.n_blocks == 500
    assert (
        capped_filter.split(make_range_digests(spark, -50_000, 0))[1].count()
        > 0.965 * 50_000
    )


def test_joins_are_exact(spark, any_size):
    docs = documents(spark, ROWS).withColumns({"digest": lit(1), "value": lit(2)})
    rows = [(*row, 1, 2) for row in ROWS]
    digest = frames.text_digest()
    lookup_df = make_numbered_documents(spark, LISTED_TEXTS).select(
        digest.alias("digest"), col("text").alias("value")
    )
    matched_texts = [(text,) for text in LISTED_TEXTS & {row[1] or "" for row in rows}]

    assert to_sorted_tuples(
        sieve.join_texts(lookup_df, docs).select("text")
    ) == to_sorted_tuples(matched_texts)
    deduplicated = to_sorted_tuples(
        sieve.select_one_per_digest(docs, digest, lookup_df)
    )
    assert set(deduplicated) <= set(rows) and to_sorted_tuples(
        (row[1] or "",) for row in deduplicated
    ) == to_sorted_tuples(matched_texts)
    assert to_sorted_tuples(
        sieve.anti_join_by_digest(docs, digest, lookup_df, digests(docs))
    ) == to_sorted_tuples(row for row in rows if (row[1] or "") not in LISTED_TEXTS)
    values = {text: text for text in LISTED_TEXTS}
    assert to_sorted_tuples(
        sieve.lookup_by_digest(docs, digest, lookup_df, "value")
    ) == to_sorted_tuples((*row[:-1], values.get(row[1] or "")) for row in rows)


def test_joins_handle_empty_tables(spark, no_docs):
    docs = make_numbered_documents(spark, ["a"])
    digest = frames.text_digest()
    empty_digests = digests(no_docs)
    assert to_sorted_tuples(
        sieve.anti_join_by_digest(docs, digest, empty_digests, digests(docs))
    ) == to_sorted_tuples(docs)
    assert sieve.select_one_per_digest(docs, digest, empty_digests).isEmpty()
    assert sieve.anti_join_by_digest(
        no_docs, digest, digests(docs), empty_digests
    ).isEmpty()
