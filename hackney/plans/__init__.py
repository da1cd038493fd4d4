"""Batch jobs.  Each job is a function of (spark, tables folder, parameters) returning a
DataFrame; ``hackney.cli`` runs any of them and writes the result as a table."""

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what batch job ``name`` returns, over views named like the tables.

    Used to test the jobs; it lives in ``hackney/plans/sql/<name>.sql``.
    """
    return resources.files("hackney.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    folder = resources.files("hackney.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
