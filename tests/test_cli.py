"""Tests for the CLI, run in the shared test SparkSession."""

import json

import pyarrow.parquet as pq
import pytest

from sensorloom.cli import main
from sensorloom.storage.database import MINUTE_AGGREGATES, RAW_READINGS
from tests.rows import (
    encode_payload,
    make_reading,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run


@pytest.fixture
def topic(command, tmp_path) -> tuple:
    """Publish three readings to a topic and return the CLI options that select it."""
    readings = [
        make_reading(1, 0, 20.25),
        make_reading(2, 10, 123.25),
        make_reading(3, 70, 30.5),
    ]
    options = ("--topic", tmp_path / "topic")
    command("publish", write_dataset(tmp_path, sensor_readings=readings), *options)
    return options


def test_end_to_end_from_database_setup_to_dashboard(command, topic, database):
    db_options = ("--database", database.name)
    assert RAW_READINGS.name in command("set-up", *db_options)
    assert "input_rows=3" in command(
        "ingest", *topic, *db_options, "--start", "earliest"
    )
    command("compact", *db_options)
    command("expire", *db_options, "--as-of", "2025-03-05T00:00:05")
    output = command("latest", *db_options)
    assert "71.75" in output
    assert "Above Threshold" in output
    anomalies_query = (
        f'SELECT * FROM "{database.name}"."sensor_anomalies" ORDER BY anomaly_time DESC'
    )
    assert "123.25" in command("sql", anomalies_query, *db_options)
    assert MINUTE_AGGREGATES.name in command("sql", "SHOW TABLES", *db_options)


def test_builtin_jobs_run_on_exported_snapshot(command, topic, database, tmp_path):
    command("replay", database.name, *topic)
    command("export", tmp_path / "snapshot", "--database", database.name, *topic)
    assert "71.75" in command("run", "rollup_hourly", tmp_path / "snapshot")
    assert "123.25" in command("run", "parse_messages", tmp_path / "snapshot")


def test_publish_lines_converts_text_lines_to_messages(command, tmp_path):
    (tmp_path / "dump.jsonl").write_text(encode_payload(make_reading(1, 0, 20.25)))
    command("publish-lines", tmp_path / "dump.jsonl", "--topic", tmp_path / "topic")
    assert "20.25" in command("peek", "--topic", tmp_path / "topic")


def test_peek_prints_only_first_messages(command, topic):
    output = command("peek", *topic, "--count", 2)
    assert "123.25" in output
    assert "30.5" not in output


def test_watch_prints_anomalies_using_custom_bounds(command, topic):
    output = command("watch", *topic, "--start", "earliest", "--bounds", 25, 200)
    assert "20.25" in output
    assert "123.25" not in output


def test_watch_prints_all_anomalies_in_large_batch(command, tmp_path):
    readings = [make_reading(n, n, 101 + n) for n in range(150)]
    command(
        "publish",
        write_dataset(tmp_path, sensor_readings=readings),
        "--topic",
        tmp_path / "t",
    )
    lines = command(
        "watch", "--topic", tmp_path / "t", "--start", "earliest"
    ).splitlines()
    assert sorted(json.loads(line)["sensor_value"] for line in lines) == list(
        range(101, 251)
    )


def test_replay_is_idempotent(command, topic, database):
    for _ in range(2):
        command("replay", database.name, *topic)
    assert collect_sorted_tuples(
        database.table(MINUTE_AGGREGATES).read(), "avg_value"
    ) == [(71.75,)]


def test_builtin_jobs_accept_named_parameters(command, small_dir, tmp_path):
    assert "latest_anomalies" in command("jobs")
    command(
        "run", "latest_anomalies", small_dir, "count=3", "--output", tmp_path / "result"
    )
    assert pq.read_table(tmp_path / "result").num_rows == 3
    with pytest.raises(SystemExit, match="takes .'count'."):
        command("run", "latest_anomalies", small_dir, "size=3")
