"""Spark catalog tables with atomic, idempotent writes.

SQL clients read a view of the declared columns. The data is stored in a managed table of the same
name in a companion storage database, where each write, or *load*, gets its own partitions. A load
becomes visible only once it is complete and the view is switched to it. The same switch hides the
loads it supersedes, which are dropped afterwards. If a run fails mid-write, the next write cleans
up. Each table supports a single writer at a time.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorloom.functions.times import HOUR, period_number, utc_date
from sensorloom.operators.lookup import filter_by_keys
from sensorloom.scratch import PARQUET_SETTINGS, cached
from sensorloom.session import preferring

# Version column of keyed tables: the ``load`` that inserted a row and its position (``place``) in it.
VERSION = "row_version"

_LOAD_ID = "load_id"
_STATE = "sensorloom.state"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_RECENT_LABELS = 8

# Tiered merging: every 8th micro-batch is merged with the previous 7, every 64th with the previous
# 63, and so on up to the largest tier. This keeps the load count low and rewrites each row at most
# four times. Batch loads may be huge, so they are excluded. Compaction leaves no micro-batches to
# merge, so it resets the count.
_MERGE_RUNS = (1, 8, 64, 512, 4096)


def storage_database(database: str) -> str:
    """Return the name of the database that stores the data behind the views in ``database``."""
    return f"{database}_storage"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it from a row."""

    column: str
    data_type: str
    of_row: Callable[[], Column]


def by_day(time_col: str) -> Partitioning:
    return Partitioning("utc_day", "date", lambda: utc_date(time_col))


def by_date(date_col: str) -> Partitioning:
    return Partitioning("utc_day", "date", lambda: col(date_col))


def by_hour(time_col: str) -> Partitioning:
    return Partitioning("epoch_hour", "bigint", lambda: period_number(time_col, HOUR))


def by_hash(key_col: str, buckets: int) -> Partitioning:
    return Partitioning(
        "key_bucket", "bigint", lambda: pmod(xxhash64(key_col), lit(buckets))
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning, sort order within files, and optional key.

    When loads are merged, rows are deduplicated by key, keeping the most recently inserted one.
    With ``latest_only``, they are also deduplicated on read.
    """

    name: str
    columns: str
    partitioning: Partitioning
    order: tuple[str, ...]
    key: tuple[str, ...] = ()
    latest_only: bool = False
    file_format: str = "parquet"

    def with_columns(self, columns: str) -> "TableSpec":
        """Return a copy of this spec with ``columns`` appended to the schema."""
        return dataclasses.replace(self, columns=f"{self.columns}, {columns}")


@dataclass(frozen=True)
class _TableState:
    """Tracks which loads are visible: all loads up to ``last``, except those it supersedes.

    Earlier loads numbered ``since`` or higher are superseded, either in the partitions listed in
    ``within`` or, if that is None, in all partitions. ``writing`` is the ID of the load in
    progress, if any. A *batch* is a load without a label.
    """

    last: str = "0"
    since: int | None = None
    within: Sequence[str] | None = None
    labels: Sequence[str] = ()
    last_batch: int = 0
    last_compaction: int = 0
    writing: str | None = None

    @property
    def number(self) -> int:
        return _parse_load_number(self.last)

    def shows(self, load_id: str, partition: str) -> bool:
        is_affected = self.since is not None and (
            self.within is None or partition in self.within
        )
        first_hidden = self.since if is_affected else self.number
        return load_id == self.last or _parse_load_number(load_id) < first_hidden

    def condition(self, partition_col: str) -> str:
        """Return the SQL predicate that selects visible rows, equivalent to ``shows``."""
        earlier_loads = f"{_LOAD_ID} < '{self.number:010d}'"
        if self.since is not None:
            is_affected = (
                "true"
                if self.within is None
                else _partition_filter_sql(partition_col, self.within)
            )
            earlier_loads += (
                f" AND NOT ({_LOAD_ID} >= '{self.since:010d}' AND {is_affected})"
            )
        return f"({_LOAD_ID} = '{self.last}' OR {earlier_loads})"


class Table:
    """A catalog table. Partitions are identified by their string value, such as ``2025-03-04``.

    ``label`` is an idempotency key: a write that reuses a recent label is treated as a retry and
    adds no rows. Labelled writes come from running jobs, so they defer dropping superseded data
    until the next write, giving in-flight queries time to finish. Unlabelled writes can do the
    same with ``defer_drop``.
    """

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self.storage = f"`{storage_database(database)}`.`{spec.name}`"
        self.schema = StructType.fromDDL(spec.columns)
        self._partition = spec.partitioning.column
        self._versions = [VERSION] if spec.key else []

    def create(self) -> None:
        """Create the table if it does not exist. Raise ``ValueError`` on a schema mismatch."""
        if not self.spark.catalog.tableExists(self.name):
            version_ddl = (
                f"{VERSION} struct<load: bigint, place: bigint>, "
                if self.spec.key
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.storage} ({self.spec.columns}, {version_ddl}"
                f"{_LOAD_ID} string, {self._partition} {self.spec.partitioning.data_type}) "
                f"USING {self.spec.file_format} PARTITIONED BY ({_LOAD_ID}, {self._partition})"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._query(self._state())}"
            )
        actual = self.spark.table(self.name).dtypes
        expected = [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]
        if actual != expected:
            raise ValueError(
                f"{self.name} has the columns {actual}, expected {expected}"
            )

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.storage}")

    def partitions(self) -> list[str]:
        state = self._state()
        return sorted(
            {part for load_id, part in self._stored() if state.shows(load_id, part)}
        )

    def last_load(self) -> int:
        """Return the 1-based number of the latest load, or 0 if the table was never written."""
        return self._state().number

    def has_load(self, label: str) -> bool:
        """Return whether a recent write used this label."""
        return label in self._state().labels

    def read(
        self, partitions: Collection[str] | None = None, versions: bool = False
    ) -> DataFrame:
        """Read the current rows of ``partitions``, or of the whole table.

        The result is valid only until the table is rewritten. For keyed tables, ``versions``
        includes the ``VERSION`` column.
        """
        predicate = (
            "true"
            if partitions is None
            else _partition_filter_sql(self._partition, partitions)
        )
        return self.spark.sql(self._query(self._state(), predicate, versions))

    def read_keys_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, without shuffling other keys' rows."""
        visible_df = self.spark.table(self.storage).filter(
            self._state().condition(self._partition)
        )
        matched_df = filter_by_keys(visible_df, keys_df, self.spec.key)
        return self._last_of_each_key(matched_df).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values (days, hours or buckets) of ``rows``."""
        values = rows.select(
            self.spec.partitioning.of_row().alias("partition")
        ).distinct()
        return [
            name
            for (name,) in values.selectExpr(_partition_name_sql("partition")).collect()
        ]

    def append(self, rows: DataFrame, label: str = "", cluster: bool = False) -> None:
        """Append rows. Insertion order follows ``insert_seq`` if present, otherwise input order.

        Every file is sorted. With ``cluster`` the files also cover non-overlapping ranges of the
        sort key, at the cost of sampling and shuffling ``rows``.
        """
        state = self._tidy(self._state())
        rows, since = self._as_inserted(rows, state), None
        uncompacted_loads = state.number + 1 - state.last_compaction
        merge_size = max(size for size in _MERGE_RUNS if uncompacted_loads % size == 0)
        if label and merge_size > 1:
            is_full_merge = self.spec.latest_only and merge_size == _MERGE_RUNS[-1]
            since = (
                0
                if is_full_merge
                else max(state.number + 1 - merge_size, state.last_batch) + 1
            )
            recent_loads_sql = self._query(
                state, f"{_LOAD_ID} >= '{since:010d}'", versions=True
            )
            rows = self._last_of_each_key(
                rows.union(rows.sparkSession.sql(recent_loads_sql))
            )
        self._write(rows, state, label, cluster, since=since)

    def replace(
        self,
        partitions: Collection[str] | None,
        rows: DataFrame,
        label: str = "",
        defer_drop: bool = False,
    ) -> None:
        """Overwrite ``partitions`` (all if None) with ``rows``, which must belong to them."""
        state = self._tidy(self._state())
        target_partitions = None if partitions is None else sorted(partitions)
        rows = self._as_inserted(rows, state)
        self._write(
            rows, state, label, defer_drop=defer_drop, since=0, within=target_partitions
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        with cached(changes):
            if affected_partitions := self.partitions_of(changes):
                self.replace(
                    affected_partitions,
                    merge_fn(self.read(affected_partitions), changes),
                    label,
                )

    def upsert(self, changes: DataFrame, label: str = "") -> None:
        """Upsert ``changes`` by the table's key. Expects one row per key."""
        if not self.spec.key:
            raise ValueError(f"{self.name} has no key to upsert by")

        def merge_by_key(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = existing.join(updates, list(self.spec.key), "left_anti")
            return unchanged.unionByName(updates.select(*self.schema.names))

        if self.spec.latest_only:
            self.append(changes, label)
        else:
            self.merge(changes, merge_by_key, label)

    def compact(self, defer_drop: bool = False) -> list[str]:
        """Sort and rewrite the partitions written since the last compaction; return their names.

        Keyed tables are deduplicated, keeping the most recently inserted row for each key.
        """
        state = self._tidy(self._state())
        stored = (
            (_parse_load_number(load_id), part) for load_id, part in self._stored()
        )
        if changed := sorted(
            {
                part
                for load_number, part in stored
                if load_number > state.last_compaction
            }
        ):
            rows = self._last_of_each_key(self.read(changed, versions=True))
            state_updates = {
                "since": 0,
                "within": changed,
                "last_compaction": state.number + 1,
            }
            self._write(
                rows, state, cluster=True, defer_drop=defer_drop, **state_updates
            )
        return changed

    def drop_partitions(self, should_drop: Callable[[str], bool]) -> None:
        """Drop the partitions matching ``should_drop`` without reading them."""
        self._drop_stored(lambda _, partition: should_drop(partition))

    def drop_superseded(self) -> None:
        """Drop superseded data now instead of at the start of the next write.

        Dropping partitions invalidates all cached DataFrames derived from the table, so call this
        before caching rows that will be written back.
        """
        self._tidy(self._state())

    def get_property(self, name: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.storage}").collect()).get(
            name
        )

    def set_property(self, name: str, value: int | dict) -> None:
        """Store a number, or a dict of names and numbers, as a JSON-encoded table property."""
        setting = f"'{name}' = '{json.dumps(value)}'"
        self.spark.sql(f"ALTER TABLE {self.storage} SET TBLPROPERTIES ({setting})")

    def _state(self) -> _TableState:
        return _TableState(**json.loads(self.get_property(_STATE) or "{}"))

    def _save(self, state: _TableState, **state_updates) -> _TableState:
        state = dataclasses.replace(state, **state_updates)
        self.set_property(_STATE, dataclasses.asdict(state))
        return state

    def _query(
        self, state: _TableState, predicate: str = "true", versions: bool = False
    ) -> str:
        columns = _format_column_list(
            [*self.schema.names, *(self._versions if versions else [])]
        )
        source_sql = (
            f"{self.storage} WHERE {state.condition(self._partition)} AND {predicate}"
        )
        if self.spec.latest_only:
            source_sql = (
                f"(SELECT *, {self._age()} AS _age FROM {source_sql}) WHERE _age = 1"
            )
        return f"SELECT {columns} FROM {source_sql}"

    def _age(self) -> str:
        return f"row_number() OVER (PARTITION BY {_format_column_list(self.spec.key)} ORDER BY {VERSION} DESC)"

    def _last_of_each_key(self, rows: DataFrame) -> DataFrame:
        if not self.spec.key:
            return rows
        return (
            rows.withColumn("_age", expr(self._age())).filter("_age = 1").drop("_age")
        )

    def _as_inserted(self, rows: DataFrame, state: _TableState) -> DataFrame:
        has_insert_seq = "insert_seq" in rows.columns
        position = (
            col("insert_seq") if has_insert_seq else monotonically_increasing_id()
        )
        load_number = lit(state.number + 1).cast("bigint")
        version = struct(load_number.alias("load"), position.alias("place")).alias(
            VERSION
        )
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return rows.select(*typed_columns, *([version] if self.spec.key else []))

    def _write(
        self,
        rows: DataFrame,
        state: _TableState,
        label: str = "",
        cluster: bool = False,
        defer_drop: bool = False,
        **state_updates,
    ) -> None:
        if not re.fullmatch(r"[a-z0-9_]*", label):
            raise ValueError(f"a label holds only a-z, 0-9 and _, unlike {label!r}")
        if label in state.labels:
            # Streaming state advances only if the micro-batch is evaluated, even on a retry.
            rows.write.format("noop").mode("append").save()
            return
        load_id = f"{state.number + 1:010d}-{uuid4().hex[:8]}"
        state = self._save(state, writing=load_id)
        self._insert(rows, load_id, cluster)
        if self._state().writing != load_id:
            self._drop_stored(lambda stored_id, _: stored_id == load_id)
            raise RuntimeError(f"another writer has taken over {self.name}")

        if label:
            state_updates["labels"] = [*state.labels, label][-_MAX_RECENT_LABELS:]
        else:
            state_updates["last_batch"] = state.number + 1
        state = self._save(state, last=load_id, **state_updates)
        self._publish(state)
        state = self._save(state, writing=None)
        if not label and not defer_drop:
            self._tidy(state)

    def _insert(self, rows: DataFrame, load_id: str, cluster: bool) -> None:
        rows = rows.withColumn(self._partition, self.spec.partitioning.of_row())
        sort_columns = [self._partition, *self.spec.order]
        if cluster:
            # Break ties by input partition ID to avoid skew when many rows share a sort key.
            salted_df = rows.withColumn("_split", spark_partition_id())
            rows = salted_df.repartitionByRange(*sort_columns, "_split").drop("_split")
        with preferring(rows.sparkSession, PARQUET_SETTINGS):
            rows.sparkSession.sql(
                f"INSERT INTO {self.storage} "
                f"PARTITION ({_LOAD_ID} = '{load_id}', {self._partition}) "
                f"SELECT * FROM {{rows}} SORT BY {_format_column_list([*sort_columns, *self._versions])}",
                rows=rows,
            )

    def _publish(self, state: _TableState) -> None:
        self.spark.sql(f"ALTER VIEW {self.name} AS {self._query(state)}")

    def _tidy(self, state: _TableState) -> _TableState:
        """Clean up after the last write: republish the view if needed and drop hidden partitions."""
        if state.writing:
            self._publish(state)
        elif state.since is None:
            return state
        self._drop_stored(
            lambda load_id, partition: not state.shows(load_id, partition)
        )
        return self._save(state, since=None, within=None, writing=None)

    def _stored(self) -> list[tuple[str, ...]]:
        """List the stored ``(load_id, partition)`` pairs. A plain append avoids this listing."""
        listing = self.spark.sql(f"SHOW PARTITIONS {self.storage}").collect()
        return [
            tuple(unquote(part.split("=")[1]) for part in row[0].split("/"))
            for row in listing
        ]

    def _drop_stored(self, should_drop: Callable[[str, str], bool]) -> None:
        specs = [
            f"PARTITION ({_LOAD_ID} = '{load_id}', {self._partition} = "
            f"{'NULL' if partition == _NULL_PARTITION else repr(partition)})"
            for load_id, partition in self._stored()
            if should_drop(load_id, partition)
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.storage} DROP IF EXISTS {', '.join(specs)}"
            )


def _parse_load_number(load_id: str) -> int:
    return int(load_id.split("-")[0])


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _partition_name_sql(partition_col: str) -> str:
    return f"coalesce(CAST(`{partition_col}` AS string), '{_NULL_PARTITION}')"


def _partition_filter_sql(partition_col: str, values: Collection[str]) -> str:
    return (
        f"{_partition_name_sql(partition_col)} IN ({', '.join(map(repr, values))})"
        if values
        else "false"
    )
