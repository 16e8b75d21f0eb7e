"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Exact duplicates are collapsed into one text, which gets a leaf in every tree.
2. Leaves are partitioned into buckets by their shortest prefix and sorted into tries. Large buckets
   are split into bounded-size chunks, and each pair of chunks is a *tile* processed by one task.
3. Using only signatures, each leaf's matched prefix is shortened as far as the target recall requires.
4. Only leaves with a candidate match are joined to their texts and verified exactly.

Every pair belongs to one tile. Tiles emit one row per leaf, with its link count and a single edge to
its connected component, so a cluster of n near-duplicates does not produce n ** 2 rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from sensorloom.llm import arrays, frames, sieve
from sensorloom.llm.lsh_forest import LEVEL_BYTES, LshForest, Subtrie
from sensorloom.operators.components import connected_components, label_components

_SKETCH_SCHEMA = "size bigint, signature binary"
_TILE_KEY = ("tree", "root", "low", "high")
_LEAF_KEY = (*_TILE_KEY, "chunk", "node")

# When sizing chunks, a leaf gets one unit of weight per this many shingles.
_SHINGLES_PER_LEAF = 500


class JaccardJoin:
    """Similarity self-join that clusters documents, given their ``doc_id`` and full ``text``.

    A class is a connected component of linked documents. Exact duplicates, including repeated rows,
    are linked. A text shorter than a shingle forms a single shingle. A null or blank text has no
    shingles and no links. Ids may be null or duplicated, and empty input produces empty output.
    ``chunk_leaves`` limits task size and does not affect the result.
    """

    def __init__(
        self, docs: DataFrame, forest: LshForest = LshForest(), chunk_leaves: int = 1000
    ):
        self._docs, self._forest = docs, forest
        sketch_udf = frames.make_chunked_udf(
            docs.sparkSession, forest.sketch, _SKETCH_SCHEMA
        )
        sketches = docs.select(
            "doc_id",
            frames.text_digest().alias("digest"),
            sketch_udf(frames.sanitize_text()).alias("s"),
        )
        self._rows = frames.materialize(
            sketches.select("doc_id", "digest", "s.*"), "sketches"
        )
        distinct_texts = (
            self._rows.filter(col("size") > 0)
            .groupBy("digest", "size", "signature")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        self._texts = frames.materialize(distinct_texts, "texts")
        self._linked = self._classify(self._verify(self._search(chunk_leaves)))

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``class_id`` and ``n_links`` (count of similar documents).

        The class id is the smallest non-null ``doc_id`` in the class.
        """
        return self._rows.join(self._linked, "digest", "left").select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate to the unchanged row with the smallest id in each class, keeping one on ties."""
        digest = frames.text_digest()
        representatives = self._linked.filter("is_first")
        keys_to_keep = representatives.select(
            _row_key(col("digest"), "class_id").alias("digest")
        )
        unlinked = sieve.anti_join_by_digest(
            self._docs, digest, self._linked, every=self._rows
        )
        return unlinked.union(
            sieve.select_one_per_digest(
                self._docs, _row_key(digest, "doc_id"), keys_to_keep
            )
        )

    def _label(self, levels: int) -> Column:
        start = col("tree") * (self._forest.depth * LEVEL_BYTES) + 1
        return col("signature").substr(start, lit(levels * LEVEL_BYTES))

    def _as_tries(self, leaves: DataFrame) -> DataFrame:
        label = self._label(self._forest.depth)
        return leaves.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, label)

    def _texts_around(self, leaves: DataFrame) -> DataFrame:
        """Prefilter texts to the given materialized leaves without shuffling signatures.

        Uses a Bloom filter, so the result may include false positives.
        """
        return sieve.BloomFilter(leaves.select("node").distinct(), "node").split(
            self._texts, "node"
        )[0]

    def _search(self, chunk_leaves: int) -> DataFrame:
        """Find the leaves with a candidate match in a tile, and the ``prefix`` length that covers it."""
        tree_ids = explode(sequence(lit(0), lit(self._forest.trees - 1)))
        weight = ceil(col("size") / _SHINGLES_PER_LEAF)
        n_chunks = ceil(F.sum("weight") / chunk_leaves)
        leaves = self._texts.withColumn("tree", tree_ids).select(
            "tree",
            xxhash64("tree", self._label(self._forest.shortest_prefix)).alias("root"),
            "node",
            least(weight, lit(chunk_leaves)).alias("weight"),
        )
        roots = (
            leaves.groupBy("tree", "root")
            .agg(count("*").alias("leaves"), n_chunks.alias("chunks"))
            .filter(col("leaves") > 1)
        )
        roots = frames.materialize(roots, "roots")
        # Most leaves are in singleton buckets, so filter them out before the join.
        prefiltered, _ = sieve.BloomFilter(roots, "root").split(
            leaves.drop("weight"), "root"
        )
        # Both sides are shuffled only for this join, so Spark can split a skewed bucket across tasks.
        candidates = frames.materialize(
            prefiltered.join(roots, ["tree", "root"]), "company"
        )
        tiled = (
            candidates.join(
                self._texts_around(candidates).select("node", "signature"), "node"
            )
            .withColumn("chunk", pmod(xxhash64("node"), "chunks"))
            .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
            .withColumns(
                {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
            )
        )
        schema = tiled.select(*_LEAF_KEY, lit(0).alias("prefix")).schema
        tries = self._as_tries(tiled.select(*_LEAF_KEY, "signature"))
        matches = frames.map_batches(tries, partial(_search, self._forest), schema)
        return frames.materialize(matches, "matches")

    def _verify(self, matches: DataFrame) -> DataFrame:
        """Verify matches, returning the ``links`` count and component ``centre`` per tile and linked node."""
        nodes = matches.select("node").distinct()
        matched_texts = self._texts_around(matches).join(nodes, "node", "left_semi")
        matched_texts = frames.materialize(
            matched_texts.select("digest", "node", "signature", "copies"), "wanted"
        )
        tries = self._as_tries(
            matches.join(sieve.join_texts(matched_texts, self._docs), "node")
        )
        schema = "node bigint, centre bigint, links bigint"
        links = frames.map_batches(tries, partial(_verify, self._forest), schema)
        return frames.materialize(links, "links")

    def _classify(self, links: DataFrame) -> DataFrame:
        """Assign a class to each linked or duplicated text. ``is_first`` marks the class representative."""
        edges = links.select(col("node").alias("a"), col("centre").alias("b"))
        components = connected_components(edges, at_most=links.count())
        degrees = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        members = (
            self._texts.join(degrees, "node", "left")
            .select(
                coalesce("component", "node").alias("component"),
                struct(
                    isnull("first_id").alias("lacks_id"), "first_id", "digest"
                ).alias("own"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
            .filter(col("n_links") > 0)
        )
        members = frames.materialize(members, "members")
        representatives = members.groupBy("component").agg(F.min("own").alias("first"))
        linked = members.join(
            frames.materialize_for_join(representatives, "firsts"), "component"
        ).select(
            "own.digest",
            col("first.first_id").alias("class_id"),
            "n_links",
            (col("own.digest") == col("first.digest")).alias("is_first"),
        )
        return frames.materialize_for_join(linked, "classes")


def _row_key(digest: Column, id_column: str) -> Column:
    """Build a binary composite key from the text digest and id, treating null as a distinct id."""
    return concat(digest, to_json(array(id_column)).cast("binary"))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = arrays.find_run_offsets(
            *(rows[name].to_numpy() for name in _TILE_KEY)
        )[:-1]
        yield rows.slice(0, offsets[-1]), offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _iter_subtries(
    forest: LshForest, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, Subtrie]]:
    signatures, _ = arrays.from_binaries(batch["signature"], np.uint16)
    labels = signatures.reshape(-1, forest.trees, forest.depth)
    shortest_prefix = forest.shortest_prefix
    tree_ids = batch["tree"].to_numpy()
    chunk_ids = batch["chunk"].to_numpy()
    side_masks = [chunk_ids == batch[name].to_numpy() for name in ("low", "high")]
    for tile in map(slice, offsets.tolist(), offsets[1:].tolist()):
        left, right = (mask[tile].nonzero()[0] for mask in side_masks)
        yield tile, Subtrie(
            labels[tile], tree_ids[tile.start], shortest_prefix, left, right
        )


def _search(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_agreement = forest.least_agreement
    for batch, offsets in _rebatch_by_tile(batches):
        prefixes = np.zeros(len(batch), np.int32)
        for tile, subtrie in _iter_subtries(forest, batch, offsets):
            prefixes[tile] = subtrie.matched_prefixes(min_agreement)
        yield batch.select(_LEAF_KEY).append_column(
            "prefix", pa.array(prefixes)
        ).filter(prefixes > 0)


def _verify(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in _rebatch_by_tile(batches):
        nodes, copies, prefixes = (
            batch[name].to_numpy() for name in ("node", "copies", "prefix")
        )
        centres = np.zeros_like(nodes)
        link_counts = np.zeros_like(nodes)
        for tile, subtrie in _iter_subtries(forest, batch, offsets):
            a, b = subtrie.links(forest, prefixes[tile], batch["text"][tile])
            for src, dst in ((a, b), (b, a)):
                np.add.at(link_counts[tile], src, copies[tile][dst])
            centres[tile] = nodes[tile][label_components(a, b, tile.stop - tile.start)]
        result = pa.record_batch(
            [nodes, centres, link_counts], ["node", "centre", "links"]
        )
        yield result.filter(link_counts > 0)
