"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string"

SYLLABLES = {
    "north": ("sk", "or", "ja", "vik", "ø", "strand", "en", "hav"),
    "south": ("ma", "lu", "ñi", "ro", "que", "dia", "sol", "é"),
    "east": ("ка", "ми", "ло", "ст", "ры", "на", "во", "дь"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "12 345 --- !!!",
    "Ünï çödé İ K 漢字かな 🙂🙂 é ́",
    "nul\x00inside a\x1fb c",
    "x" * 5000,
    "again " * 3000,
    "a line\n\na line\n \n \na line\r\n",
)


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""
    rng, tokens = random.Random(f"{lang}{seed}"), []
    for position in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 2, 3, 4))))
        separator = rng.choice((". ", ".\n")) if position % 9 == 8 else " "
        tokens.append((word.capitalize() if position % 9 == 0 else word) + separator)
    return "".join(tokens).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with typical, edge-case and very long texts.

    Includes null, duplicate and boundary ids, as well as fully duplicated rows.
    """
    rows = [
        (n, generate_text(n, 20 + 7 * n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    rows += [(100 + n, text, "north") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(200, 40), "north"),
        (None, None, None),
        (3, generate_text(201, 30), None),
    ]
    rows += [
        (-(2**63), generate_text(202, 30), "north"),
        (2**63 - 1, generate_text(203, 200_000), "north"),
    ]
    return rows + rows[:2]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENTS).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, ((doc_id, text, "north") for doc_id, text in enumerate(texts))
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-insensitive comparison."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=repr)


def lower_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
