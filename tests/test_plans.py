"""Tests comparing each built-in job that has an exact result with its reference SQL."""

import pytest

from sensorloom.operators.broadcasting import BROADCAST_BYTES_SETTING
from sensorloom.operators.slicing import SLICE_ROWS_SETTING
from sensorloom.plans import has_reference_sql, load_reference_sql
from sensorloom.plans.catalog import discover_jobs
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()
FLEETS = ("small", "awkward", "empty")
CASES = [
    (job_name, dataset)
    for job_name in JOBS
    for dataset in FLEETS
    if has_reference_sql(job_name) or dataset == "empty"
]


def assert_job_result(spark, job_name: str, dataset: str, data_dir: str) -> None:
    if dataset == "awkward":
        # Force the code paths used for very large tables.
        spark.conf.set(SLICE_ROWS_SETTING, 7)
        spark.conf.set(BROADCAST_BYTES_SETTING, 0)
    result = JOBS[job_name](spark, data_dir)
    if has_reference_sql(job_name):
        assert_same_rows(result, run_sql(load_reference_sql(job_name), data_dir))
    else:
        assert result.isEmpty()


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
