"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cardmill.plans import (
    cleaning,
    estimates,
    extraction,
    indexes,
    loading,
    market,
    matching,
    models,
    monitoring,
    pages,
    replays,
    scraping,
    search,
    sheets,
    titles,
)

_MODULES = (
    scraping,
    pages,
    extraction,
    cleaning,
    titles,
    search,
    indexes,
    sheets,
    loading,
    replays,
    monitoring,
    market,
    matching,
    estimates,
    models,
)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose required arguments are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, member in vars(module).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        ):
            signature = inspect.getfullargspec(member)
            if signature.args[
                : len(signature.args) - len(signature.defaults or ())
            ] == ["spark", "data_dir"]:
                jobs[name] = member
    return jobs


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
