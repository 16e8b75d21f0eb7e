"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from sensorloom.llm import frames, sieve
from sensorloom.llm.inverted_index import PositionalIndex
from sensorloom.scratch import scratch_path


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (columns ``item_id``, ``text``).

    A word is a *hit* if it is part of a match of ``window`` consecutive words of an item, or of the
    whole item if that is shorter. Returns one row per indexed row, including duplicates and null ids:

    - ``doc_id``, ``n_words`` and ``n_hit``. A null or empty text has no words.
    - ``item_ids``: the sorted, distinct ids of the matched items. An item with a null id counts
      towards ``n_hit`` but is not listed.
    - ``contaminated``: true if there are hits and they cover at least ``min_hit_percent`` of the words.

    An empty benchmark produces no hits, and an empty index produces no rows.
    """
    hits = (
        index.search(benchmark, window)
        .groupBy("segment", "row")
        .agg(
            _count_covered_positions(
                sort_array(collect_set(struct("start", "end")))
            ).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = zeroifnull("n_hit")
    meets_threshold = 100 * n_hit >= min_hit_percent * col("n_words")
    return (
        index.documents()
        .join(hits, ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Rows are filtered by text, regardless of id."""
    texts = docs.select(frames.text_digest().alias("doc_id"), "text")
    index = PositionalIndex.build(texts, scratch_path(docs.sparkSession, "index"))
    report = measure_contamination(index, benchmark, window, min_hit_percent)
    digest = col("doc_id").alias("digest")
    flagged = frames.materialize(
        report.filter("contaminated").select(digest).distinct(), "contaminated"
    )
    return sieve.anti_join_by_digest(
        docs, frames.text_digest(), flagged, index.documents().select(digest)
    )


def _count_covered_positions(sorted_spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        newly_covered = end - greatest(acc["end"], span["start"])
        return struct((acc["size"] + newly_covered).alias("size"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        sorted_spans, struct(zero.alias("size"), zero.alias("end")), merge_span
    )["size"]
