import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit, pmod, xxhash64
from sensorloom.llm.frames import sanitize_text
from sensorloom.llm.interpolation import InterpolatedModel
from tests.compare import assert_same_rows
from tests.llm.corpus import lower_words, make_numbered_documents, generate_text


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + lower_words(text) + ["end"]
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        max_order_ngrams = [
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ]
        ngrams = [ngram[start:] for ngram in max_order_ngrams for start in range(order)]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.types = sum(len(ngram) == 1 for ngram in self.counts)

    def log_probability(self, text: str | None, weights: list) -> float:
        total = 0.0
        for ngram in extract_ngrams(text, len(weights)):
            prob = 1 / (self.types + 1)
            for n, bucket_weights in enumerate(weights, 1):
                if context_count := self.contexts[ngram[-n:-1]]:
                    weight = bucket_weights[int(2 * math.log2(context_count))]
                    prob = (
                        weight * self.counts[ngram[-n:]] / context_count
                        + (1 - weight) * prob
                    )
            total += math.log10(prob)
        return total


def test_scores_match_reference_model(spark, odd, odd_docs):
    docs = odd_docs.withColumns({"role": lit("clash"), "score": lit(1)})
    model = InterpolatedModel(docs, pmod("doc_id", lit(4)) != 2, deleted_percent=30)
    held_out_mask = [doc_id is None or doc_id % 4 == 2 for doc_id, _, _ in odd]
    reference = ReferenceModel(
        [row[1] for row, is_held_out in zip(odd, held_out_mask) if not is_held_out], 3
    )
    total_tokens = reference.contexts[()]
    expected = []
    for (doc_id, text, _), is_held_out in zip(odd, held_out_mask):
        counts = [reference.counts[ngram] for ngram in extract_ngrams(text, 1)]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + reference.types + 1))
            for count in counts
        )
        score = reference.log_probability(text, model.weights)
        expected.append(
            (
                doc_id,
                is_held_out,
                len(counts),
                sum(map(bool, counts)),
                total_tokens,
                unigram_score,
                score,
            )
        )
    scores = model.scores()
    assert_same_rows(scores, spark.createDataFrame(expected, scores.schema))


def test_learned_weights_maximise_validation_likelihood(spark):
    docs = make_numbered_documents(
        spark,
        [
            f"{generate_text(n % 20, 40)} {generate_text(100 + n, 120)}"
            for n in range(120)
        ],
    )
    model = InterpolatedModel(docs, lit(True), deleted_percent=30)
    split_rows = docs.select(
        "text", pmod(xxhash64(sanitize_text()), 100) < 30
    ).collect()
    reference = ReferenceModel(
        [text for text, is_validation in split_rows if not is_validation], 3
    )
    reference.types = ReferenceModel([text for text, _ in split_rows], 1).types

    def log_likelihood(weights: list) -> float:
        return sum(
            reference.log_probability(text, weights)
            for text, is_validation in split_rows
            if is_validation
        )

    for order, learned in enumerate(model.weights):
        lower_order_weights = model.weights[:order]
        for delta in (-0.03, 0.03):
            perturbed = np.clip(learned + delta, 1e-6, 1 - 1e-6)
            assert log_likelihood([*lower_order_weights, perturbed]) < log_likelihood(
                [*lower_order_weights, learned]
            )
    assert len(set(model.weights[1])) > 3


def test_held_out_texts_do_not_affect_training_scores(spark):
    texts = [generate_text(n, 60) for n in range(30)]
    results = []
    for held_out_text in (generate_text(0, 60), "something else"):
        docs = make_numbered_documents(spark, [*texts, held_out_text])
        model = InterpolatedModel(docs, col("doc_id") < 30, order=2)
        results.append(model.scores().filter("NOT held_out"))
    assert_same_rows(*results)


def test_handles_empty_training_set(spark, no_docs):
    assert InterpolatedModel(no_docs, lit(True), order=1).scores().isEmpty()
    scores = InterpolatedModel(
        make_numbered_documents(spark, ["a b"]), lit(False), order=2
    ).scores()
    assert tuple(scores.first()) == (0, True, 3, 0, 0, 0.0, 0.0)
