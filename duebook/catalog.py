"""Job discovery and introspection for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from duebook import models, plans, reports, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions whose positional parameters are ``spark`` and ``source``, keyed by name."""
    jobs = {}
    for package in (plans, reports, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def get_job_options(job: Job) -> dict[str, type]:
    """Map a job's keyword-only parameters to their types, unwrapping optional types."""
    hints = get_type_hints(job)
    return {
        name: (get_args(hints[name]) or [hints[name]])[0]
        for name in inspect.getfullargspec(job).kwonlyargs
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Job) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "source"]
