from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sensorloom.llm.crf import ChainPosterior
from sensorloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    to_sorted_tuples,
    make_numbered_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_language_model(odd_docs)


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 8])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in ((0, 4), (4, 5), (5, 8)):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        path_weights = np.exp(path_scores)
        for path, prob in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    posterior = ChainPosterior(scores, transitions, offsets)
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_evidence_propagates_through_long_chain():
    scores, switch_prob = np.zeros((2000, 2)), 0.0005
    scores[1000, 0] = 50
    transitions = np.log(
        [[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]]
    )
    expected = 0.5 + 0.5 * (1 - 2 * switch_prob) ** np.abs(np.arange(2000) - 1000)
    marginals = ChainPosterior(scores, transitions, np.array([0, 2000])).marginals()
    assert marginals[:, 0] == pytest.approx(expected, abs=1e-4)


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        (generate_text(300, size, lang), lang)
        for lang, size in zip(SYLLABLES, (12, 30, 8))
    ]
    text = " 42 ".join(part for part, _ in parts)
    row = identify_languages(make_numbered_documents(spark, [text]), model).first()
    assert [
        (text[span.start : span.end], span.lang) for span in row.lang_spans
    ] == parts
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.6, abs=0.02))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(odd_docs, odd, model):
    rows = identify_languages(odd_docs.withColumn("score", lit("old")), model).collect()
    assert len(rows) == len(odd)
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (row.score > 0) == has_letter
        assert 0 <= row.score <= 1


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(odd_docs):
    baseline_model = fit_language_model(odd_docs, max_documents=7)
    shuffled_model = fit_language_model(
        odd_docs.union(odd_docs).repartition(5), max_documents=7
    )
    assert (
        baseline_model.languages == shuffled_model.languages == tuple(sorted(SYLLABLES))
    )
    assert np.array_equal(baseline_model.weights, shuffled_model.weights)
    assert len(fit_language_model(odd_docs, max_documents=2).languages) == 2


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_text(400, 20, lang) for lang in SYLLABLES)
    docs = make_numbered_documents(
        spark, [generate_text(401, 5, "east"), mixed_text, "123", None]
    )
    docs = docs.withColumns({"score": lit("mine"), "a.b": lit(1)})
    filtered_docs = filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns and to_sorted_tuples(
        filtered_docs
    ) == to_sorted_tuples(docs.filter("doc_id = 0"))


def test_model_without_labels_predicts_undetermined(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).isEmpty()
    assert (
        identify_languages(make_numbered_documents(spark, ["text"]), model)
        .first()
        .lang_pred
        == "und"
    )
