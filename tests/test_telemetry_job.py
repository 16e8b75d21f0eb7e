"""End-to-end tests for the streaming job, from topic to tables, across micro-batches and restarts."""

import dataclasses
import json
import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from sensorloom import schemas
from sensorloom.analytics.messages import OnBadMessage
from sensorloom.functions.times import HOUR, MINUTE, SECOND
from sensorloom.functions.values import STATISTIC_COLUMNS
from sensorloom.plans.ingest import continuous_store_job
from sensorloom.sources.topics import Start
from sensorloom.storage.database import (
    ANOMALIES,
    ANOMALY_LOG,
    MINUTE_AGGREGATES,
    QUARANTINE,
    RAW_READINGS,
    Database,
)
from sensorloom.storage.tables import Table, TableSpec
from sensorloom.streaming.ingest import (
    JobSettings,
    run_telemetry_job,
    start_aggregation,
)
from sensorloom.streaming.open_windows import OPEN_WINDOWS, WindowAggregator
from sensorloom.streaming.runner import RunReport, await_queries
from tests.compare import assert_same_rows
from tests.rows import (
    FileFeed,
    time_at,
    frame,
    make_message,
    raw_message,
    make_reading,
    collect_sorted_tuples,
    write_dataset,
)
from tests.worked import make_aggregate_row


class JobHarness:
    """Runs the job against an isolated topic and database. Each run restarts the job."""

    def __init__(self, database: Database, feed: FileFeed):
        self.database = database
        self.feed = feed

    def run(
        self, *messages: dict, start_at: Start = Start.EARLIEST, **settings
    ) -> RunReport:
        """Publish ``messages``, process all available input, and return the run report."""
        self.feed.send(*messages)
        spark = self.database.spark
        topic = str(self.feed.path)
        return run_telemetry_job(
            spark, topic, self.database, start_at, JobSettings(**settings)
        )

    def rows(self, table: TableSpec, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(self.database.table(table).read(), *columns)


@pytest.fixture
def job(spark, database, tmp_path) -> JobHarness:
    return JobHarness(database, FileFeed(spark, tmp_path, schemas.MESSAGES))


def test_window_is_written_once_after_five_second_watermark_delay(job):
    job.run(
        make_message(1, 10, 1), make_message(2, 59.999, 3), make_message(3, 64.999, 2)
    )
    assert job.rows(MINUTE_AGGREGATES, "event_time") == []

    # The first message is well behind the watermark, but its window is still open.
    report = job.run(make_message(4, 30.5, 8), make_message(5, 65, 2, "other device"))
    expected = [(time_at(30), 1, 8, 4, 3)]
    assert job.rows(MINUTE_AGGREGATES, "event_time", *STATISTIC_COLUMNS) == expected
    assert (report.late_rows_dropped, report.state_rows) == (0, 2)

    assert job.run(make_message(6, 31, 700)).late_rows_dropped == 1
    assert job.run().deliveries == 0
    assert job.rows(MINUTE_AGGREGATES, "event_time", *STATISTIC_COLUMNS) == expected
    assert job.rows(ANOMALIES, "anomaly_time", "sensor_value") == [(time_at(31), 700)]


@pytest.mark.parametrize(
    "table", [ANOMALIES, MINUTE_AGGREGATES, OPEN_WINDOWS], ids=lambda table: table.name
)
def test_crash_after_write_does_not_duplicate_rows(job, table):
    write = Table._write

    def write_then_fail(self: Table, *args, **kwargs) -> None:
        write(self, *args, **kwargs)
        if self.spec == table and self.partitions():
            raise InterruptedError

    messages = [
        make_message(1, 0, 150),
        make_message(2, 0, 150),
        raw_message(3, None),
        make_message(4, 70, 20),
    ]
    with mock.patch.object(Table, "_write", write_then_fail):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.run(*messages)
    job.run()
    assert job.rows(MINUTE_AGGREGATES, "avg_value", "reading_count") == [(150, 2)]
    assert job.rows(ANOMALIES, "sensor_value") == [(150,), (150,)]
    assert job.rows(QUARANTINE, "msg_offset", "reason") == [(3, "empty")]


def test_backlog_is_skipped_only_on_first_start(job):
    job.run(make_message(1, 0, 101), start_at=Start.LATEST)
    job.run(make_message(2, 0, 102), start_at=Start.LATEST)
    assert job.rows(ANOMALIES, "sensor_value") == [(102,)]
    assert len(list(job.feed.path.iterdir())) == 2


def test_fail_policy_stops_at_bad_message_and_quarantine_policy_resumes(job):
    # The malformed payload is synthetic test data.
    messages = [
        make_message(1, 0, 101),
        raw_message(2, "{broken"),
        make_message(3, 0, 103),
    ]
    job.feed.send(*messages)
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="message 2 is rejected .*: {broken"
        ):
            job.run(on_bad=OnBadMessage.FAIL)
        assert job.rows(ANOMALIES, "sensor_value") == [(101,)]
        assert job.database.spark.streams.active == []

    job.run(on_bad=OnBadMessage.QUARANTINE)
    assert job.rows(ANOMALIES, "sensor_value") == [(101,), (103,)]
    assert job.rows(QUARANTINE, "payload") == [("{broken",)]


def test_future_reading_beyond_max_lead_does_not_advance_watermark(job):
    job.run(
        make_message(1, 0, 10), make_message(2, 10**8, 10, "fast clock"), max_lead=HOUR
    )
    job.run(make_message(3, 30, 20), make_message(4, 65, 20), max_lead=HOUR)
    assert job.rows(MINUTE_AGGREGATES, "avg_value", "reading_count") == [(15, 2)]
    assert job.rows(QUARANTINE, "msg_offset", "reason") == [(2, "dated_ahead")]


def test_raw_readings_are_retained_until_hourly_partition_expires(job):
    job.run(
        make_message(1, 0.5, 1),
        make_message(2, 3600, 2),
        land_raw=True,
        retention_clock=lambda: time_at(0),
    )
    assert job.rows(RAW_READINGS, "timestamp") == [(time_at(0),), (time_at(3600),)]
    job.run(
        make_message(3, 3600, 2),
        land_raw=True,
        retention_clock=lambda: time_at(25 * 3600),
    )
    assert job.rows(RAW_READINGS, "value", "location") == [(2, "room")] * 2


def maintenance_settings(hours: float) -> dict:
    return {
        "land_raw": True,
        "upkeep_every": 6 * HOUR,
        "retention_clock": lambda: time_at(3600 * hours),
    }


def test_maintenance_runs_retention_and_compaction_once_per_interval(spark, job):
    history = [make_aggregate_row(1, 10, 7), make_aggregate_row(2, 10, 8)]
    job.database.table(MINUTE_AGGREGATES).append(
        frame(spark, history, schemas.AGGREGATE_VERSIONS)
    )
    job.run(make_message(1, 10, 1), **maintenance_settings(24))
    assert job.rows(MINUTE_AGGREGATES, "avg_value") == [(8,)]

    job.run(
        make_message(2, 6 * 3600, 2),
        make_message(3, 6 * 3600 + 1, 3),
        **maintenance_settings(24.5),
    )
    assert job.rows(MINUTE_AGGREGATES, "avg_value") == [(1,), (8,)]
    assert job.rows(RAW_READINGS, "value") == [(1,), (2,), (3,)]

    job.run(**maintenance_settings(30))
    assert job.rows(MINUTE_AGGREGATES, "avg_value") == [(1,)]
    assert job.rows(RAW_READINGS, "value") == [(3,)]


def test_sql_reads_stay_consistent_during_maintenance(spark, job):
    job.run(make_message(1, 0, 101), **maintenance_settings(0))
    job.run(make_message(2, 1, 102), **maintenance_settings(1))
    table_name = job.database.table(ANOMALIES).name
    set_property = Table.set_property
    snapshots = []
    files_in_use = (
        spark.table(table_name).selectExpr("input_file_name()").distinct().collect()
    )

    def set_property_spy(*args) -> None:
        snapshots.append(collect_sorted_tuples(spark.table(table_name), "sensor_value"))
        set_property(*args)

    with mock.patch.object(Table, "set_property", set_property_spy):
        job.run(**maintenance_settings(6))
    assert snapshots and all(rows == [(101,), (102,)] for rows in snapshots)
    # A query that started before maintenance can still read its input files.
    assert spark.read.parquet(*(path for (path,) in files_in_use)).count() == 2


def test_crash_during_maintenance_does_not_lose_or_duplicate_rows(job):
    compact = Table.compact

    def compact_then_fail(table: Table, **kwargs) -> None:
        compact(table, **kwargs)
        raise InterruptedError

    with mock.patch.object(Table, "compact", compact_then_fail):
        with pytest.raises(StreamingQueryException):
            job.run(
                make_message(1, 0, 101),
                make_message(2, 70, 20),
                **maintenance_settings(0),
            )
    job.run(**maintenance_settings(0))
    assert job.rows(RAW_READINGS, "value") == [(20,), (101,)]
    assert job.rows(ANOMALIES, "sensor_value") == [(101,)]
    assert job.rows(MINUTE_AGGREGATES, "max_value") == [(101,)]


def test_anomaly_log_has_one_day_retention(job):
    for offset, hours in enumerate((0, 1, 25)):
        job.run(
            make_message(offset, 0, 101 + offset),
            retention_clock=lambda: time_at(3600 * hours),
        )
    assert job.rows(ANOMALY_LOG, "sensor_value") == [(102,), (103,)]
    assert len(job.rows(ANOMALIES, "sensor_value")) == 3


def test_single_query_reads_each_message_once_for_both_sinks(job):
    job.run(make_message(1, 0, 101), start_at=Start.LATEST)
    assert (
        job.run(
            make_message(2, 1, 102), make_message(3, 70, 20), start_at=Start.LATEST
        ).input_rows
        == 2
    )
    assert job.rows(MINUTE_AGGREGATES, "avg_value") == [(102,)]
    assert job.rows(ANOMALIES, "sensor_value") == [(102,)]


def test_continuous_job_partitions_single_file_batch_across_all_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    messages = [
        make_message(n, 0, 20) | {"received_at": time_at(1)} for n in range(50 * cores)
    ]
    data_dir = write_dataset(tmp_path, sensor_messages=messages)
    add = WindowAggregator.add
    partition_ids = []

    def add_spy(aggregator: WindowAggregator, readings, label: str) -> None:
        partition_ids.extend(readings.selectExpr("spark_partition_id()").collect())
        add(aggregator, readings, label)

    with mock.patch.object(WindowAggregator, "add", add_spy):
        continuous_store_job(
            spark, data_dir, first_start=time_at(0), last_run=time_at(60)
        )
    assert (len(partition_ids), len(set(partition_ids))) == (len(messages), cores)


@pytest.fixture
def minutes(database) -> WindowAggregator:
    """Return an aggregator that appends closed one-minute windows unchanged to the ``closed`` table."""
    closed_table = database.table(dataclasses.replace(OPEN_WINDOWS, name="closed"))
    return WindowAggregator(
        database, closed_table.append, MINUTE, 5 * SECOND, arrival="reading_id"
    )


def test_each_batch_is_aggregated_once(spark, minutes):
    read_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(value):
        read_count.add(1)
        return value

    for batch_id in range(3):
        batch_df = frame(spark, [make_reading(batch_id, 70 * batch_id, 20)])
        minutes.add(
            batch_df.withColumn("value", count_reads("value")), f"delivery_{batch_id}"
        )
    assert (read_count.value, len(minutes)) == (3, 1)


def test_window_state_handles_nulls_duplicates_and_empty_batch(
    spark, database, minutes
):
    rows_with_nulls = [
        make_reading(2, 2, 0) | {"value": None},
        make_reading(3, 3, 0) | {"reading_time": None},
    ]
    first_batch = [
        make_reading(1, 1, 6),
        make_reading(1, 1, 6),
        *rows_with_nulls,
        make_reading(4, 4, 9, None),
    ]
    for batch_id, rows in enumerate([first_batch, [], [make_reading(5, 70, 1)]]):
        minutes.add(frame(spark, rows), f"delivery_{batch_id}")
    closed_df = spark.table(f"{database.name}.closed")
    assert collect_sorted_tuples(
        closed_df, "device_id", "max_value", "reading_count"
    ) == [(None, 9, 1), ("a", 6, 3)]
    assert len(minutes) == 1


def test_small_batch_writes_aggregates_to_single_file(job):
    job.run(
        *(make_message(n, 0, 20, f"device {n}") for n in range(40)),
        make_message(40, 70, 20),
    )
    aggregates_df = job.database.table(MINUTE_AGGREGATES).read()
    file_names = aggregates_df.selectExpr("input_file_name()").collect()
    assert (len(file_names), len(set(file_names))) == (40, 1)


def test_window_closing_and_late_data_handling_match_spark_watermark(spark, job):
    rng = random.Random(0)
    reference_db = Database.scratch(spark)
    for first_offset in range(0, 300, 100):
        offsets = range(first_offset, first_offset + 100)
        job.run(
            *(
                make_message(n, n - rng.choice([0, 5, 90]), n % 7, "ab"[n % 2])
                for n in offsets
            )
        )
        await_queries(start_aggregation(job.feed.send(), reference_db))
    assert_same_rows(
        *(db.table(MINUTE_AGGREGATES).read() for db in (job.database, reference_db))
    )
