"""DuckDB reference queries for jobs that can be expressed in SQL. Tests validate job output against them."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_terms"


def list_sql_jobs() -> list[str]:
    """Return the names of jobs that have a reference query."""
    return sorted(
        {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
        - {_SHARED_SQL_NAME}
    )


def load_sql_definition(job_name: str) -> str:
    """Return a job's reference query with the shared CTEs. Input tables must be registered under their own names."""
    shared_ctes, body = (
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_SQL_NAME, job_name)
    )
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{body})"
