"""The command line: run the stream job, look after its tables, and run ready-made jobs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from sensorloom.analytics import dashboards, messages
from sensorloom.analytics.aggregates import EventTime
from sensorloom.functions.values import NORMAL_BOUNDS, Bounds
from sensorloom.plans.catalog import discover_jobs
from sensorloom.session import build_session
from sensorloom.sources.dataset import Dataset
from sensorloom.sources.lines import read_lines
from sensorloom.sources.topics import Start, Topic, resolve_topic
from sensorloom.storage import database as tables
from sensorloom.storage import loading, upkeep
from sensorloom.storage.database import Database
from sensorloom.storage.export import export_dataset
from sensorloom.storage.sql_database import SqlDatabase
from sensorloom.storage.tables import VERSION
from sensorloom.streaming.ingest import (
    DEFAULT_SOURCE,
    JobSettings,
    run_telemetry_job,
    print_anomalies,
)
from sensorloom.streaming.monitors import MONITORS, run_monitors
from sensorloom.streaming.runner import await_queries, read_topic_stream

# Tables must outlive the command, which Spark's in-memory catalog would not let them do.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_PARAMETER_TYPES = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: seconds,
}


def _get_or_create_session(settings: dict[str, str] | None = None) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings)


def _get_database(args: Namespace) -> Database:
    return Database(
        _get_or_create_session(_PERSISTENT_CATALOG_CONF), args.database, args.location
    )


def _get_topic(args: Namespace) -> Topic:
    return resolve_topic(args.topic, args.tasks)


def set_up(args: Namespace) -> None:
    """Create the database and its tables, check access, and list what they hold."""
    database = _get_database(args)
    database.set_up(args.reset)
    database.check_access()
    database.describe().show(100, truncate=False)


def ingest(args: Namespace) -> None:
    """Run the stream job from a topic into the tables."""
    settings = JobSettings(
        every=args.every,
        on_bad=args.on_bad,
        window=args.window,
        allowance=args.allowance,
        max_lead=args.max_lead,
        event_time=args.event_time,
        bounds=Bounds(*args.bounds),
        land_raw=args.land_raw,
        upkeep_every=args.upkeep_every,
        sql_database=SqlDatabase.from_environment(),
    )
    database = _get_database(args)
    print(
        run_telemetry_job(
            database.spark, _get_topic(args), database, args.start, settings
        )
    )


def monitor(args: Namespace) -> None:
    """Keep further tables up to date from a topic: sessions, alerts, alarms and live views."""
    database = _get_database(args)
    readings = messages.parse(read_topic_stream(_get_topic(args), database, args.start))
    numbered = readings.withColumnRenamed("msg_offset", "reading_id")
    for report in run_monitors(
        numbered, database, [MONITORS[t] for t in args.tables], args.every
    ):
        print(report)


def watch(args: Namespace) -> None:
    """Print all of a topic's anomalies as they come, writing no table."""
    database = Database.scratch(_get_or_create_session())
    settings = JobSettings(every=args.every, bounds=Bounds(*args.bounds))
    await_queries(
        print_anomalies(
            read_topic_stream(_get_topic(args), database, args.start),
            database,
            settings,
        )
    )


def peek(args: Namespace) -> None:
    """Show the first messages of a topic."""
    _get_topic(args).peek(_get_or_create_session(), args.count).show(
        args.count, truncate=False
    )


def publish(args: Namespace) -> None:
    """Send a dataset's readings to a topic as JSON messages."""
    _get_topic(args).publish(
        messages.encode(Dataset(_get_or_create_session(), args.data_dir).readings)
    )


def publish_lines(args: Namespace) -> None:
    """Send the lines of text files to a topic, each as one message."""
    _get_topic(args).publish(
        read_lines(_get_or_create_session(), args.path, args.first_offset)
    )


def replay(args: Namespace) -> None:
    """Rebuild, in a new database, the aggregates of a message-by-message run over a topic."""
    database = _get_database(args)
    loading.replay_topic(_get_topic(args).read(database.spark), database)


def latest(args: Namespace) -> None:
    """Show the newest aggregates and anomalies."""
    database = _get_database(args)
    versions = database.table(tables.MINUTE_AGGREGATES).read(versions=True)
    for newest in (
        dashboards.get_recent_aggregates(versions, args.count, version=VERSION).drop(
            VERSION
        ),
        dashboards.get_recent_anomalies(
            database.table(tables.ANOMALIES).read(), args.count
        ),
    ):
        newest.show(args.count, truncate=False)


def sql(args: Namespace) -> None:
    """Run an SQL statement in the database. Names may be in double quotes, as in standard SQL."""
    database = _get_database(args)
    session = database.spark.newSession()
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", True)
    session.catalog.setCurrentDatabase(database.name)
    session.sql(args.statement).show(args.count, truncate=False)


def expire(args: Namespace) -> None:
    """Remove the raw readings that are past their retention."""
    raw = _get_database(args).table(tables.RAW_READINGS)
    upkeep.enforce_retention(raw, args.as_of or datetime.now(UTC), args.retention)


def compact(args: Namespace) -> None:
    """Sort and deduplicate the tables fully, while no job writes. Running jobs merge their own."""
    database = _get_database(args)
    specs = (*tables.CORE_TABLES, tables.QUARANTINE, *MONITORS.values())
    for spec in filter(database.has_table, specs):
        print(
            f"{spec.name}: compacted {len(database.table(spec).compact())} partitions"
        )


def export(args: Namespace) -> None:
    """Copy the tables, and a topic if one is named, to a dataset folder for the ready-made jobs."""
    database = _get_database(args)
    topic = resolve_topic(args.topic).read(database.spark) if args.topic else None
    export_dataset(database, args.data_dir, topic)


def jobs(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Run a ready-made job on a dataset folder, and save its result or show the first rows."""
    job = discover_jobs()[args.job]
    parameters = _parse_job_parameters(job, args.parameters)
    result = job(_get_or_create_session(), args.data_dir, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    optional = list(inspect.signature(job).parameters.values())[2:]
    types = {p.name: _PARAMETER_TYPES.get(p.annotation, str) for p in optional}
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(given.keys() - types.keys()):
        raise SystemExit(f"{job.__name__} takes {list(types)}, not {unknown}")
    return {name: types[name](text) for name, text in given.items()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sensorloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    defaults = JobSettings()

    def command(
        action: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    database, topic, stream, bounds = (ArgumentParser(add_help=False) for _ in range(4))
    database.add_argument("--database", default=tables.DEFAULT_NAME)
    database.add_argument("--location", help="the folder of a new database")
    topic.add_argument(
        "--topic", default=DEFAULT_SOURCE, help="kafka://host:port/name or a folder"
    )
    topic.add_argument(
        "--tasks", type=int, help="spread a narrow topic over this many tasks"
    )
    stream.add_argument("--start", type=Start, choices=Start, default=Start.LATEST)
    stream.add_argument(
        "--every", type=seconds, help="keep running, at intervals of seconds"
    )
    bounds.add_argument(
        "--bounds",
        type=float,
        nargs=2,
        default=(NORMAL_BOUNDS.low, NORMAL_BOUNDS.high),
        metavar=("LOW", "HIGH"),
    )

    option = command(set_up, database).add_argument
    option(
        "--reset",
        action="store_true",
        help="drop the core tables first, losing their rows",
    )

    option = command(ingest, topic, database, stream, bounds).add_argument
    option("--on-bad", choices=list(messages.OnBadMessage), default=defaults.on_bad)
    option("--window", type=seconds, default=defaults.window, help="in seconds")
    option("--allowance", type=seconds, default=defaults.allowance, help="in seconds")
    option(
        "--max-lead",
        type=seconds,
        help="reject readings dated more seconds ahead of receipt",
    )
    option("--event-time", choices=list(EventTime), default=defaults.event_time)
    option("--land-raw", action="store_true", help="keep every reading for one day")
    option(
        "--upkeep-every", type=seconds, help="expire and compact the tables, in seconds"
    )

    command(monitor, topic, database, stream).add_argument(
        "tables", nargs="+", choices=MONITORS
    )
    command(watch, topic, stream, bounds)
    command(peek, topic).add_argument("--count", type=int, default=5)
    command(publish, topic).add_argument("data_dir")
    command(latest, database).add_argument("--count", type=int, default=10)

    option = command(publish_lines, topic).add_argument
    option("path", help="a file, folder or pattern; compressed files are unpacked")
    option(
        "--first-offset",
        type=int,
        default=0,
        help="for a folder that already holds messages",
    )

    option = command(sql, database).add_argument
    option("statement")
    option("--count", type=int, default=100, help="the number of rows to show")

    option = command(replay, topic).add_argument
    option("database", help="a database other than that of the running job")
    option("--location", help="the folder of a new database")

    option = command(expire, database).add_argument
    option("--as-of", type=datetime.fromisoformat, help="an ISO time; now by default")
    option("--retention", type=seconds, default=upkeep.RAW_RETENTION, help="in seconds")

    option = command(export, database).add_argument
    option("data_dir", help="a new folder")
    option("--topic", help="kafka://host:port/name or a folder")

    command(compact, database)
    command(jobs)

    option = command(run).add_argument
    option("job", choices=discover_jobs(), metavar="job")
    option("data_dir")
    option("parameters", nargs="*", metavar="name=value")
    option("--output", help="a new folder for the result, in Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(arguments)
    args.action(args)
