"""Tests for generic operators on skewed data against plain window functions and Python loops."""

import bisect
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, stddev, when

from sensorloom.analytics import deadband, peers
from sensorloom.operators import components, folds, kmeans, ranks
from sensorloom.operators.asof import asof_join
from sensorloom.operators.broadcasting import BROADCAST_BYTES_SETTING
from sensorloom.operators.components import connected_components
from sensorloom.operators.cuts import RangeBoundaries
from sensorloom.operators.slicing import SLICE, SLICE_ROWS_SETTING, WindowFrame, Slicing
from sensorloom.plans import load_reference_sql
from sensorloom.session import preferring
from sensorloom.sources.dataset import Dataset
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_dicts, frame, make_reading, collect_sorted_tuples

POINTS = "key string, time bigint, id bigint, value double"


def generate_points(count: int, seed: int) -> list[dict]:
    """Generate rows with many duplicate times and a hot key holding about half of the rows."""
    rng = random.Random(seed)
    keys = rng.choices(["hot", "", "a", "b", "rare"], [50, 20, 19, 10, 1], k=count)
    return [
        {"key": key, "time": rng.randrange(-9, 30), "id": row_id, "value": rng.random()}
        for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    "count, broadcast_bytes",
    [(1, 0), (510, 0), (511, 10**6), (512, 0), (5001, 10**6), (5001, 0)],
)
def test_range_boundary_search_matches_bisect(spark, count, broadcast_bytes):
    boundary_values = [i // 2 * 3 for i in range(count)]
    with preferring(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        boundaries = RangeBoundaries(
            spark.range(count).selectExpr("struct(id DIV 2 * 3 AS place) AS cut")
        )
    assert len(boundaries) == count
    ids = range(-1, boundary_values[-1] + 2)
    df = spark.range(ids.start, ids.stop)
    actual = boundaries.count_passed(
        df, "passed", lambda boundary: boundary["place"] <= col("id")
    )
    assert collect_sorted_tuples(actual, "id", "passed") == [
        (n, bisect.bisect_right(boundary_values, n)) for n in ids
    ]


def test_hot_key_is_sliced_evenly_and_small_keys_are_not_split(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000).select("id", key.alias("key"), lit(0).alias("time"))
    with preferring(spark, {SLICE_ROWS_SETTING: "2000"}):
        slicing = Slicing.of(df, ["key"], ["time", "id"])
    slice_sizes = collect_sorted_tuples(
        slicing.assign(df).groupBy("key", SLICE).count(), "key", "count"
    )
    assert max(size for _, size in slice_sizes) < 4000
    assert sum(key >= 0 for key, _ in slice_sizes) == 1000


def test_slice_size_is_respected_with_many_slices(spark):
    df = spark.range(300_000).withColumn("key", lit(0))
    with preferring(spark, {SLICE_ROWS_SETTING: "2"}):
        slicing = Slicing.of(df, ["key"], ["id"])
    assert slicing.assign(df).groupBy(SLICE).count().agg(F.max("count")).first()[0] == 2


def test_kmeans_raises_when_not_converged(spark):
    points = spark.range(1000).selectExpr("double(id) AS x")
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.fit_centroids(points, ["x"], 4, max_iterations=2)


def test_sliced_scans_match_unsliced_windows(spark, small_slices):
    df = frame(spark, generate_points(300, seed=1), POINTS)
    order_by = ["time", "id"]
    slicing = Slicing.of(df, ["key"], order_by)
    assert slicing.cuts
    scanned = slicing.scan(
        df, **{wf.value: (folds.moments_aggregator("value"), wf) for wf in WindowFrame}
    )
    actual, expected = [], []
    for window_frame in WindowFrame:
        moments = col(window_frame.value)
        window = window_frame.frame(["key"], order_by)
        actual += [moments["mean"], folds.sample_stddev(moments)]
        expected += [avg("value").over(window), stddev("value").over(window)]
    column_names = ["id", *map(str, range(len(actual)))]
    assert_same_rows(
        scanned.select("id", *actual).toDF(*column_names),
        df.select("id", *expected).toDF(*column_names),
    )


def test_lag_and_lead_work_across_slices_smaller_than_offset(spark):
    df = frame(spark, generate_points(120, seed=2), POINTS)
    with preferring(spark, {SLICE_ROWS_SETTING: "2"}):
        slicing = Slicing.of(df, ["key"], ["time", "id"])
    lag_lead_df = slicing.lead(
        slicing.lag(df, ["id"], "back1", "back2", "back3"), ["id"], "next"
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = df.select(
        "id", *(lag("id", offset).over(window) for offset in (1, 3, -1))
    )
    actual = lag_lead_df.select("id", "back1.id", "back3.id", "next.id")
    assert_same_rows(actual.toDF(*"abcd"), expected.toDF(*"abcd"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_attach_matches_plain_join(spark, small_slices, how):
    df = frame(spark, generate_points(4000, seed=3), POINTS)
    key_counts = df.filter("key != 'a'").groupBy("key").count()
    expected = df.join(key_counts, "key", how)
    assert_same_rows(
        Slicing.of(df, ["key"], ["id"]).attach(df, key_counts, how), expected
    )


@pytest.mark.parametrize("allow_equal", [True, False])
def test_asof_join_matches_latest_preceding_row(spark, small_slices, allow_equal):
    left = generate_points(150, seed=4)
    right = generate_points(40, seed=5)
    input_dfs = (frame(spark, rows, POINTS) for rows in (left, right))
    joined = collect_dicts(
        asof_join(*input_dfs, ["key"], "time", "time", "match", allow_equal)
    )
    assert len(joined) == len(left)
    for row in joined:
        candidates = [
            (right_row["time"], right_row["id"], right_row["value"])
            for right_row in right
            if right_row["key"] == row["key"]
            and right_row["time"] < row["time"] + allow_equal
        ]
        assert (row["match"] and tuple(row["match"].values())) == max(
            candidates, default=None
        )


def test_medians_are_exact(spark, small_slices):
    rows = generate_points(301, seed=6)
    times_by_key = defaultdict(list)
    for row in rows:
        times_by_key[row["key"]].append(row["time"])
    histogram = ranks.histogram(frame(spark, rows, POINTS), ["key"], "time")
    medians = (
        ranks.with_ranks(histogram, ["key"], "time")
        .groupBy("key")
        .agg(ranks.median("time"))
    )
    assert dict(medians.collect()) == {
        key: statistics.median(times) for key, times in times_by_key.items()
    }


def test_connected_components_merge_chains_and_stars_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 5)
    nodes = [
        f"node {node_id}" for node_id in random.Random(7).sample(range(10**6), 152)
    ]
    chain = nodes[:100]
    star = nodes[100:150]
    pair = nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    edges_df = frame(
        spark, [dict(zip("ab", edge)) for edge in edges], "a string, b string"
    )
    nodes_by_component = defaultdict(list)
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for node, component in connected_components(edges_df).collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(
        component_id in members for component_id, members in nodes_by_component.items()
    )


def test_blockwise_room_correlations_match_reference_sql(spark, awkward_dir):
    actual = peers.compute_room_correlations(
        Dataset(spark, awkward_dir).readings, block_size=2
    )
    expected = run_sql(load_reference_sql("device_correlations"), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_deadband_anchors_propagate_across_slices(spark, small_slices):
    rng = random.Random(8)
    rows, seconds, value = [], 0, 50.0
    for reading_id in range(600):
        seconds += rng.choices([0, 10, 600], [20, 79, 1])[0]
        value += rng.choice([-0.125, 0, 0.125])
        rows.append(make_reading(reading_id, seconds, value))

    expected, anchor = {}, rows[0]
    for row in rows:
        elapsed_seconds = (row["reading_time"] - anchor["reading_time"]).total_seconds()
        if abs(row["value"] - anchor["value"]) > 0.5 or elapsed_seconds >= 600:
            anchor = row
        expected[anchor["reading_id"]] = expected.get(anchor["reading_id"], 0) + 1
    filtered = deadband.apply_deadband(frame(spark, rows))
    assert (
        dict(collect_sorted_tuples(filtered, "reading_id", "represented_count"))
        == expected
    )
