"""Job registry.

A job is a public function in ``plans``, ``streaming`` or ``models`` whose positional arguments are ``spark``
and ``source``. Its other arguments are keyword-only with defaults, and it returns a DataFrame.
"""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from lagledger import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            jobs.update(
                {
                    name: member
                    for name, member in members
                    if _is_job(member, module_info.name)
                }
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "source"]
    )
