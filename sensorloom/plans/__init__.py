"""Built-in jobs that run on a directory of telemetry tables.

Each job takes ``(spark, data_dir)``, returns a DataFrame and never modifies the directory.
Jobs that write tables use a scratch database and return the data read back from it.
Default dates and IDs match the sample fleet described in the README.
"""

from importlib.resources import files
from string import Template


class _SqlTemplateResolver(dict):
    def __missing__(self, name: str) -> str:
        return load_reference_sql(name)


def has_reference_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Estimates and models with no exact result do not."""
    return (files(__name__) / "sql" / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the job's equivalent DuckDB query, used to validate results on small samples.

    In the files under ``sql``, ``${other}`` expands to the query in ``other.sql``.
    """
    sql = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return Template(sql.strip()).safe_substitute(_SqlTemplateResolver())
