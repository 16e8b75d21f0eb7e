import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit
from sensorloom.llm.decontamination import measure_contamination, drop_contaminated
from sensorloom.llm.inverted_index import PositionalIndex
from tests.llm.corpus import to_sorted_tuples, documents, make_numbered_documents

ITEMS = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_report(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            item[pos : pos + ngram_size]
            for pos in range(len(item) - ngram_size + 1)
            if item
        }
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + ngram_size] in ngrams
        ):
            matched_positions.update(range(pos, pos + ngram_size))
            matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    digest = hashlib.sha256(",".join(sorted_ids).encode()).hexdigest()
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(sorted_ids),
        digest,
        contaminated,
    )


def reference_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    spans, merged_spans = [], []
    for start in range(-slop, len(words)):
        term_positions = [
            [
                pos
                for pos in range(max(min_pos, 0), min(min_pos + slop + 1, len(words)))
                if words[pos] == word
            ]
            for min_pos, word in enumerate(phrase, start)
        ]
        if all(term_positions):
            spans.append(
                (
                    min(hits[0] for hits in term_positions),
                    max(hits[0] for hits in term_positions) + 1,
                )
            )
    for start, end in sorted(spans):
        if merged_spans and start < merged_spans[-1][1]:
            start, end = merged_spans[-1][0], max(merged_spans.pop()[1], end)
        merged_spans.append((start, end))
    return merged_spans


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcdef", k=rng.randrange(30)) for _ in range(40)]
    phrases = [rng.choices("abcdefg", k=rng.randrange(1, 5)) for _ in range(25)]
    docs = make_numbered_documents(spark, map(" ".join, texts))
    PositionalIndex.build(docs, f"{tmp_path}/index", segment_bytes=200)
    items = spark.createDataFrame(list(enumerate(map(" ".join, phrases))), ITEMS)
    matches = PositionalIndex(spark, f"{tmp_path}/index").search(
        items, slop=slop, block_bytes=150
    )
    assert to_sorted_tuples(
        matches.select("doc_id", "item_id", "start", "end")
    ) == to_sorted_tuples(
        (doc_id, item_id, *span)
        for doc_id, words in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for span in reference_matches(words, phrase, slop)
    )


def test_drop_contaminated_filters_by_text_and_preserves_other_rows(spark):
    rows = [
        (1, "the quote", None),
        (1, "clean", None),
        (None, "The quote!", None),
        (None,) * 3,
    ]
    docs = documents(spark, rows * 2).withColumn("contaminated", lit(True))
    benchmark = spark.createDataFrame(
        [("q", "the quote")], "item_id string, text string"
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert to_sorted_tuples(clean_docs) == to_sorted_tuples(
        (*row, True) for row in rows[1::2] * 2
    )


def test_handles_empty_tables(spark, no_docs, tmp_path):
    assert drop_contaminated(
        no_docs, spark.createDataFrame([(1, "a")], ITEMS)
    ).isEmpty()
    index = PositionalIndex.build(
        make_numbered_documents(spark, ["a b"]), f"{tmp_path}/index"
    )
    assert to_sorted_tuples(
        measure_contamination(index, spark.createDataFrame([], ITEMS))
    ) == [(0, 2, 0, [], False)]
