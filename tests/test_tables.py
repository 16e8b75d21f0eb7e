"""Tests for table storage and maintenance, including interrupted and retried runs."""

import dataclasses
import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, raise_error, when

from sensorloom import schemas
from sensorloom.analytics.aggregates import current_aggregates
from sensorloom.storage import upkeep
from sensorloom.storage.database import (
    ANOMALIES,
    MINUTE_AGGREGATES,
    RAW_READINGS,
    Database,
    to_raw_rows,
)
from sensorloom.storage.export import export_dataset
from sensorloom.storage.tables import Table
from tests.rows import time_at, frame, make_reading, collect_sorted_tuples

DAY = 86_400


def make_minute_row(seconds: float, value: float, insert_seq: int = 0) -> dict:
    statistics = dict.fromkeys(["min_value", "max_value", "avg_value"], float(value))
    key_fields = {
        "device_id": "a",
        "sensor_type": "temperature",
        "event_time": time_at(seconds),
    }
    return {**key_fields, **statistics, "reading_count": 1, "insert_seq": insert_seq}


def make_minutes_df(spark, *rows: tuple):
    return frame(
        spark, [make_minute_row(*row) for row in rows], schemas.AGGREGATE_VERSIONS
    )


def values(table: Table, column: str = "avg_value") -> list[float]:
    return [value for (value,) in collect_sorted_tuples(table.read(), column)]


def list_parquet_files(database: Database) -> set[Path]:
    return set(Path(urlsplit(database.location).path).rglob("*.parquet"))


@contextmanager
def interrupted_after(step: str) -> Iterator[None]:
    original = getattr(Table, step)

    def call_then_fail(*args) -> None:
        original(*args)
        raise InterruptedError

    with mock.patch.object(Table, step, call_then_fail), pytest.raises(
        InterruptedError
    ):
        yield


def read_values_via_sql(table: Table) -> list[float]:
    client = table.spark.newSession()
    return [
        value
        for (value,) in collect_sorted_tuples(
            client.sql(f"SELECT * FROM {table.name}"), "avg_value"
        )
    ]


def test_set_up_preserves_rows_unless_reset(spark, database):
    database.set_up()
    database.check_access()
    database.table(MINUTE_AGGREGATES).append(make_minutes_df(spark, (0, 1), (60, 2)))
    database.set_up()
    query = f"SELECT * FROM {database.name}.sensor_minute_aggregates ORDER BY event_time DESC"
    assert [row["avg_value"] for row in spark.sql(query).collect()] == [2, 1]
    assert (
        spark.sql(f"SHOW TABLES IN {database.name}").filter("NOT isTemporary").count()
        == 3
    )

    database.set_up(reset=True)
    assert spark.sql(query).isEmpty()


def test_rejects_schema_mismatch_with_existing_table(database):
    database.table(ANOMALIES)
    with pytest.raises(ValueError, match="has the columns"):
        database.table(ANOMALIES.with_columns("note string"))


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="not a valid database name"):
        Database(spark, "a`; DROP")


def test_files_are_sorted_with_non_overlapping_ranges(spark, database):
    rows = [
        make_reading(n, n * 37 % 3600 + 0.9, n, f"device {n % 7}") for n in range(400)
    ]
    database.table(RAW_READINGS).append(to_raw_rows(frame(spark, rows)), cluster=True)
    rows_per_file = sorted(
        [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(RAW_READINGS.order).to_pylist()
        ]
        for path in list_parquet_files(database)
    )
    scanned_rows = [row for file_rows in rows_per_file for row in file_rows]
    assert len(scanned_rows) == len(rows)
    assert all(previous <= current for previous, current in pairwise(scanned_rows))
    assert all(time.microsecond == 0 for *_, time in scanned_rows)


def test_retried_append_is_idempotent(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    df = make_minutes_df(spark, (0, 1), (DAY, 2))
    with interrupted_after("_insert"):
        table.append(df.filter("avg_value = 1"), label="delivery_1")
    assert read_values_via_sql(table) == []
    table.append(df, label="delivery_1")
    table.append(df, label="delivery_1")
    assert values(table) == [1, 2]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, database):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = make_minutes_df(spark, *((60 * n, n) for n in range(20))).repartition(2)
    table = database.table(MINUTE_AGGREGATES)
    table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert values(table) == list(range(20))


def test_upsert_replaces_by_key_without_rewriting_other_partitions(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    table.append(make_minutes_df(spark, (-DAY, 1)))
    previous_day_files = list_parquet_files(database)
    table.append(make_minutes_df(spark, (0, 2), (1, 3)))
    table.upsert(make_minutes_df(spark, (1, 30), (2, 40)))
    assert values(table) == [1, 2, 30, 40]
    assert previous_day_files < list_parquet_files(database)


def test_failed_replace_leaves_table_unchanged(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    table.append(make_minutes_df(spark, (0, 1), (60, 2)))
    failing_expr = when(col("avg_value") == 2, raise_error("disk full")).otherwise(0.0)
    with pytest.raises(PySparkException):
        table.replace(
            table.partitions(), table.read().withColumn("min_value", failing_expr)
        )
    assert values(table, "min_value") == [1, 2]


def test_interrupted_backfill_loses_no_rows_and_can_be_retried(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    table.append(make_minutes_df(spark, (0, 1), (61, 2)))
    readings_df = frame(spark, [make_reading(1, 61.5, 20), make_reading(2, 130, 30)])
    with interrupted_after("_publish"):
        upkeep.backfill_aggregates(readings_df, table)
    assert values(table) == [1, 20, 30]

    upkeep.backfill_aggregates(readings_df, table)
    assert values(table) == [1, 20, 30]
    assert spark.table(table.storage).count() == 3


def test_backfilled_anomalies_are_added_once(spark, database):
    table = database.table(ANOMALIES)
    rows = [
        make_reading(1, 0, 150),
        make_reading(2, 0, 150),
        make_reading(3, 0, -math.inf),
        make_reading(4, 0, 50),
    ]
    upkeep.add_missing_anomalies(frame(spark, rows[:2]), table)
    upkeep.add_missing_anomalies(frame(spark, rows), table)
    assert values(table, "sensor_value") == [-math.inf, 150, 150]


def test_backfill_restores_missing_duplicates_and_is_idempotent(spark, database):
    table = database.table(ANOMALIES)
    rows = [make_reading(n, n / 10, 150) for n in range(3)]
    for batch in (rows[:1], rows, rows, rows[:2]):
        upkeep.add_missing_anomalies(frame(spark, batch), table)
    assert values(table, "sensor_value") == [150] * 3


def test_catalog_lists_only_declared_columns(spark, database):
    database.set_up()
    tables = [
        t.name for t in spark.catalog.listTables(database.name) if not t.isTemporary
    ]
    assert (
        sum(
            len(spark.catalog.listColumns(f"{database.name}.{name}")) for name in tables
        )
        == 20
    )


def test_upsert_is_atomic_for_sql_readers(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    snapshots = []
    table.append(make_minutes_df(spark, (0, 1), (60, 2)))
    set_property = table.set_property

    def set_property_spy(*args) -> None:
        snapshots.append(tuple(read_values_via_sql(table)))
        set_property(*args)

    with mock.patch.object(table, "set_property", set_property_spy):
        table.upsert(make_minutes_df(spark, (60, 20)))
    assert snapshots == [(1, 2), (1, 2), (1, 20), (1, 20)]


def test_retry_publishes_write_interrupted_before_view_swap(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    df = make_minutes_df(spark, (0, 1))
    with mock.patch.object(Table, "_publish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            table.append(df, label="delivery_1")
    table.append(df, label="delivery_1")
    assert read_values_via_sql(table) == [1]


def test_conflicting_concurrent_write_fails_without_committing_rows(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    concurrent_writer = database.table(MINUTE_AGGREGATES)
    insert = table._insert

    def insert_after_concurrent_write(*args) -> None:
        concurrent_writer.append(make_minutes_df(spark, (0, 1)))
        insert(*args)

    with mock.patch.object(table, "_insert", insert_after_concurrent_write):
        with pytest.raises(RuntimeError, match="another writer"):
            table.append(make_minutes_df(spark, (60, 2)))
    table.append(make_minutes_df(spark, (120, 3)))
    assert read_values_via_sql(table) == [1, 3]


def test_many_batches_keep_partition_count_and_listing_calls_low(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    partition_counts = []
    with mock.patch.object(table, "_stored", wraps=table._stored) as listing_spy:
        for batch_id in range(66):
            table.append(
                make_minutes_df(spark, (60 * batch_id, batch_id)),
                label=f"delivery_{batch_id}",
            )
            partition_counts.append(
                len(spark.sql(f"SHOW PARTITIONS {table.storage}").collect())
            )
    assert (max(partition_counts), partition_counts[-1], listing_spy.call_count) == (
        15,
        3,
        8,
    )
    assert read_values_via_sql(table) == list(range(66))


def test_next_merge_runs_eight_batches_after_compaction(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    file_counts = []
    table.append(make_minutes_df(spark, (0, 0)))
    table.compact()
    for batch_id in range(1, 9):
        table.append(
            make_minutes_df(spark, (60 * batch_id, batch_id)),
            label=f"delivery_{batch_id}",
        )
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts[:7] == [2, 3, 4, 5, 6, 7, 8]
    assert table.read().select(input_file_name()).distinct().count() == 2
    assert read_values_via_sql(table) == list(range(9))


def test_latest_only_table_returns_one_row_per_key_before_and_after_merge(
    spark, database
):
    table = database.table(dataclasses.replace(MINUTE_AGGREGATES, latest_only=True))
    table.upsert(make_minutes_df(spark, (0, 100), (60, 50)))
    for value in range(8, 0, -1):
        table.upsert(make_minutes_df(spark, (60, value)), label=f"delivery_{value}")
        assert read_values_via_sql(table) == [value, 100]
    assert collect_sorted_tuples(spark.table(table.storage), "avg_value") == [
        (1,),
        (2,),
        (50,),
        (100,),
    ]


def test_compaction_deduplicates_by_insert_order_within_load(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    table.append(make_minutes_df(spark, (0, 7, 2), (0, 5, 3), (0, 9, 1)))
    assert values(table) == [5, 7, 9]
    table.compact()
    assert values(table) == [5]


def test_compaction_keeps_latest_row_per_key_even_if_interrupted(spark, database):
    table = database.table(MINUTE_AGGREGATES)
    table.append(make_minutes_df(spark, (0, 9), (60, 2)))
    table.append(make_minutes_df(spark, (0, 1)))
    with interrupted_after("_publish"):
        table.compact()
    assert values(table) == [1, 2]

    table.compact()
    assert table.compact() == []
    assert collect_sorted_tuples(spark.table(table.storage), "avg_value") == [
        (1,),
        (2,),
    ]


def test_replay_of_last_batch_is_skipped_after_compaction(spark, database):
    table = database.table(RAW_READINGS)
    batches = [to_raw_rows(frame(spark, [make_reading(n, n, n)])) for n in range(3)]
    for batch_id, batch_df in enumerate(batches):
        table.append(batch_df, label=f"delivery_{batch_id}")
    assert table.compact() == table.partitions()
    table.append(batches[-1], label="delivery_2")
    assert values(table, "value") == [0, 1, 2]


def test_retention_deletes_expired_rows_from_storage_and_is_idempotent(spark, database):
    raw_table = database.table(RAW_READINGS)
    times = [-DAY, 0, 1800.9, 1801, 3600, 9 * DAY]
    raw_table.append(
        to_raw_rows(
            frame(spark, [make_reading(n, time, n) for n, time in enumerate(times)])
        )
    )
    upkeep.enforce_retention(raw_table, as_of=time_at(DAY + 1800))
    remaining_files = list_parquet_files(database)
    assert values(raw_table, "value") == [3, 4, 5]
    assert sum(pq.ParquetFile(path).metadata.num_rows for path in remaining_files) == 3

    upkeep.enforce_retention(raw_table, as_of=time_at(DAY + 1800))
    assert list_parquet_files(database) == remaining_files
    upkeep.enforce_retention(raw_table, as_of=time_at(DAY + 1801))
    assert values(raw_table, "value") == [4, 5]


def test_daily_rollup_refreshes_only_changed_days(spark, database):
    rollup_table = database.table(upkeep.DAILY_ROLLUP)
    inserts = [(0, -50, 1), (60, 10, 2), (DAY, 7, 3)]
    assert (
        len(upkeep.refresh_daily_rollup(make_minutes_df(spark, *inserts), rollup_table))
        == 2
    )
    second_day_files = {
        path
        for path in list_parquet_files(database)
        if str(time_at(DAY).date()) in str(path)
    }

    corrected_df = make_minutes_df(spark, *inserts, (0, 20, 4))
    assert upkeep.refresh_daily_rollup(corrected_df, rollup_table) == [
        time_at(0).date()
    ]
    assert upkeep.refresh_daily_rollup(corrected_df, rollup_table) == []
    assert collect_sorted_tuples(rollup_table.read(), "min_value", "avg_value") == [
        (7, 7),
        (10, 15),
    ]
    assert second_day_files and second_day_files < list_parquet_files(database)


def test_daily_rollup_handles_min_and_max_years(spark, database):
    rollup_table = database.table(upkeep.DAILY_ROLLUP)
    times = [-739_300 * DAY, 2_912_700 * DAY]
    versions_df = make_minutes_df(
        spark, *((time, 1, insert_seq) for insert_seq, time in enumerate(times))
    )
    days = upkeep.refresh_daily_rollup(versions_df, rollup_table)
    assert [day.year for day in days] == [1, 9999]
    assert collect_sorted_tuples(rollup_table.read(), "event_date") == [
        (day,) for day in days
    ]


def test_export_numbers_rows_in_load_order_and_does_not_overwrite(
    spark, database, tmp_path
):
    for value in (9, 1):
        database.table(MINUTE_AGGREGATES).append(
            make_minutes_df(spark, (0, value), (DAY, value))
        )
        database.table(RAW_READINGS).append(
            to_raw_rows(frame(spark, [make_reading(0, value, value)]))
        )
    snapshot = export_dataset(database, str(tmp_path))
    assert collect_sorted_tuples(
        current_aggregates(snapshot.aggregates), "avg_value"
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(snapshot.readings, "reading_id", "reading_time") == [
        (0, time_at(9)),
        (1, time_at(1)),
    ]
    with pytest.raises(PySparkException, match="already exists"):
        export_dataset(database, str(tmp_path))
