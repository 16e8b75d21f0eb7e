"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorloom.plans import (
    dashboards,
    detection,
    ingest,
    models,
    signals,
    streams,
    tables,
)

MODULES = (ingest, tables, dashboards, detection, signals, streams, models)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
