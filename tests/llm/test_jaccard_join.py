import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sensorloom.llm import arrays, frames
from sensorloom.llm.jaccard_join import JaccardJoin
from sensorloom.llm.lsh_forest import LshForest, Subtrie
from sensorloom.operators.broadcasting import BROADCAST_BYTES_SETTING
from sensorloom.session import preferring
from tests.llm.corpus import to_sorted_tuples, documents, lower_words, generate_text


def all_pairs_classes(rows: list[tuple]) -> list[tuple]:
    words = [lower_words(row[1]) for row in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return [
        (row[0], min(doc_ids, default=None), degree)
        for row, doc_ids, degree in zip(rows, member_ids, degrees)
    ]


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def make_near_duplicates() -> list[tuple]:
    """Build near-duplicate rows around the Jaccard similarity threshold.

    Includes a cluster near the threshold, a long transitive chain, and pairs at and just below
    the threshold.
    """
    rng, base_words, texts = random.Random(0), generate_text(500, 120).split(), []
    for variant in range(60):
        edit_positions = set(rng.sample(range(120), variant % 3))
        texts.append(
            " ".join(
                f"x{variant}" if pos in edit_positions else w
                for pos, w in enumerate(base_words)
            )
        )
    texts += [make_word_sequence(start, start + 104) for start in range(0, 400, 10)]
    texts += [
        make_word_sequence(1000, 1084),
        make_word_sequence(1000, 1104),
        make_word_sequence(2000, 2083),
        make_word_sequence(2000, 2104),
    ]
    texts += ["Two Words", "two\nwords", "two words more"]
    return [(1000 - n, text, None) for n, text in enumerate(texts)] + [
        (None, texts[0], None)
    ]


@pytest.mark.parametrize("chunk_leaves, broadcast_rows", [(1000, 1000), (7, 0)])
def test_classes_and_link_counts_match_brute_force(
    spark, odd, monkeypatch, chunk_leaves, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = odd + make_near_duplicates()
    docs = documents(spark, rows).withColumns(
        {"digest": lit(1), "class_id": lit("mine")}
    )
    join = JaccardJoin(docs, chunk_leaves=chunk_leaves)
    expected = all_pairs_classes(rows)
    assert to_sorted_tuples(join.classes()) == to_sorted_tuples(expected)

    deduplicated = join.one_per_class()
    singletons = [(doc_id,) for doc_id, _, degree in expected if not degree]
    assert to_sorted_tuples(deduplicated.select("doc_id")) == to_sorted_tuples(
        singletons + [*{(c,) for _, c, degree in expected if degree}]
    )
    assert (
        deduplicated.columns == docs.columns and deduplicated.exceptAll(docs).isEmpty()
    )


def test_saturated_filters_do_not_affect_results(spark):
    rows = make_near_duplicates() + [(n, generate_text(n, 30), None) for n in range(50)]
    expected = all_pairs_classes(rows)
    with preferring(spark, {BROADCAST_BYTES_SETTING: "0"}):
        join = JaccardJoin(frames.materialize(documents(spark, rows), "docs"))
        assert to_sorted_tuples(join.classes()) == to_sorted_tuples(expected)
        assert to_sorted_tuples(
            join.one_per_class().select("doc_id")
        ) == to_sorted_tuples({row[1:2] for row in expected})


def test_signature_collision_rates_match_theory():
    forest = LshForest()
    texts = [
        make_word_sequence(n, n + size)
        for n in range(0, 90_000, 60)
        for size in (44, 54)
    ]
    signatures, _ = arrays.from_binaries(
        forest.sketch(pa.array(texts)).field("signature"), np.uint16
    )
    left, right = signatures.reshape(-1, 2, forest.trees, forest.depth).swapaxes(0, 1)
    prefix_matches = (left == right)[:, :, : forest.shortest_prefix].all(axis=2)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert prefix_matches.mean() == pytest.approx(0.8**forest.shortest_prefix, abs=0.01)
    assert prefix_matches.any(axis=1).mean() > 0.999
    assert (left == right).sum(axis=(1, 2)).min() >= forest.least_agreement


def test_each_leaf_uses_longest_matching_prefix():
    labels = np.array(
        [[1, 1, 1, 1], [1, 1, 1, 1], [1, 2, 3, 4], [1, 2, 5, 4], [1, 7, 8, 9]], "u2"
    )
    leaf_indices = np.arange(5)
    subtrie = Subtrie(
        labels[:, None], tree=0, shortest=1, left=leaf_indices, right=leaf_indices
    )
    assert subtrie.matched_prefixes(least_agreement=3).tolist() == [4, 4, 2, 2, 0]


def test_higher_recall_requires_shorter_prefixes():
    assert LshForest(recall=0.9).shortest_prefix > LshForest().shortest_prefix
    with pytest.raises(ValueError, match="out of reach"):
        LshForest(trees=2)


def test_empty_input_returns_no_rows(no_docs):
    join = JaccardJoin(no_docs)
    assert join.classes().isEmpty() and join.one_per_class().isEmpty()
