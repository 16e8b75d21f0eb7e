"""Export a snapshot of the telemetry database as a dataset folder for the built-in jobs."""

from pyspark.sql import DataFrame

from sensorloom import schemas
from sensorloom.operators.numbering import number_in_file_order
from sensorloom.scratch import PARQUET_SETTINGS
from sensorloom.session import preferring
from sensorloom.sources.dataset import Dataset
from sensorloom.storage.database import CORE_TABLES, Database, from_raw_rows


def export_dataset(
    database: Database, output_dir: str, messages: DataFrame | None = None
) -> Dataset:
    """Write the three core tables and any ``messages`` to ``output_dir``, without overwriting.

    Readings and aggregate inserts are numbered in load order. The tables do not preserve arrival
    order within a load, so use the messages for lateness analysis. The threshold rules table is
    written empty.
    """
    spark = database.spark
    raw_readings, aggregates, anomalies = (
        database.table(spec).read() for spec in CORE_TABLES
    )
    tables = {
        "sensor_messages": messages or spark.createDataFrame([], schemas.MESSAGES),
        "sensor_readings": from_raw_rows(
            number_in_file_order(raw_readings, "reading_id")
        ),
        "stored_aggregates": number_in_file_order(aggregates, "insert_seq"),
        "stored_anomalies": anomalies,
        "threshold_rules": spark.createDataFrame([], schemas.THRESHOLD_RULES),
    }
    dataset = Dataset(spark, output_dir)
    with preferring(spark, PARQUET_SETTINGS):
        for name, df in tables.items():
            df.write.parquet(dataset.path(name))
    return dataset
