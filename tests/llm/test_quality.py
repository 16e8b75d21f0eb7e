import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sensorloom.llm.quality import (
    QualityThresholds,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    to_sorted_tuples,
    documents,
    make_numbered_documents,
    generate_text,
)

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_measures(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (n, generate_text(n, 500, lang), lang) for n in range(10) for lang in SYLLABLES
    ]
    return fit_language_profiles(documents(spark, rows))


def test_base_metrics_match_reference_implementation(spark, odd, odd_docs):
    filler = [f"w{n}" for n in range(40)]
    boundary_texts = [" ".join(filler[:n]) for n in (9, 10)]
    boundary_texts += [f"a b c d e {' '.join(filler[:n])} a b c d e" for n in (39, 40)]
    boundary_texts += ["A b c d e a b c d e # <b> 5% & $ | *"]
    docs = odd_docs.union(make_numbered_documents(spark, boundary_texts))
    scored_docs = evaluate_quality(docs, fit_language_profiles(docs))
    rows = [*odd, *enumerate(boundary_texts)]
    expected = [(row[0], *base_measures(row[1] or "")) for row in rows]
    assert to_sorted_tuples(scored_docs.select("doc_id", *BASE)) == to_sorted_tuples(
        expected
    )


def test_profiles_count_every_document_and_break_ties_by_sort_order(spark):
    rows = [
        (1, "B b, a A. c", "x"),
        (1, "B b, a A. c", "x"),
        (2, "z 9", None),
        (3, None, "y"),
    ]
    unlabelled, labelled = fit_language_profiles(documents(spark, rows), common_words=1)
    assert (unlabelled.lang, unlabelled.common_words) == (None, ("9",))
    assert (labelled.common_words, labelled.word_counts) == (("a",), (4, 6))
    assert labelled.class_counts == (6, 4, 0, 8, 0, 4, 0, 0)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(np.array([[4, 0], [0, 3], [1, 1]]), (7, 0))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_accepts_prose_of_varying_length_and_rejects_low_quality_text(
    spark, references
):
    clean_texts = {
        generate_text(50 + n, n, lang): lang
        for lang in SYLLABLES
        for n in (12, 31, 80, 3000)
    }
    low_quality_texts = [
        generate_text(1, 200).upper(),
        generate_text(2, 200).replace(" ", " ### "),
        " ".join(str(n * 7919) for n in range(200)),
        " ".join(word for word in generate_text(3, 900).split() if len(word) > 8),
    ]
    scored_docs = evaluate_quality(
        make_numbered_documents(spark, [*clean_texts, *low_quality_texts]), references
    )
    results = {row.text: row for row in scored_docs.collect()}
    assert {
        text: results[text].nearest_lang for text in clean_texts if results[text].kept
    } == clean_texts
    assert not any(
        results[text].base_failed or results[text].kept for text in low_quality_texts
    )


def test_skips_histogram_check_below_minimum_length(spark, references):
    uppercase_docs = make_numbered_documents(spark, ["A B C D E F G H I J"])
    for min_chars, expected_kept in ((20, True), (19, False)):
        thresholds = QualityThresholds(min_judged_chars=min_chars)
        assert (
            evaluate_quality(uppercase_docs, references, thresholds).first().kept
            is expected_kept
        )


def test_handles_empty_tables_and_column_name_collisions(spark, no_docs):
    assert fit_language_profiles(no_docs) == []
    assert evaluate_quality(no_docs, []).isEmpty()
    docs = make_numbered_documents(spark, [generate_text(1, 50)]).withColumns(
        {"kept": lit("old"), "a.b": lit(1)}
    )
    row = evaluate_quality(docs, []).first()
    assert (row.kept, row["a.b"], row.char_distance, row.nearest_lang) == (
        True,
        1,
        None,
        None,
    )
