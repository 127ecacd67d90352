"""Registry of the jobs available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flatworth.plans import (
    audit,
    cleaning,
    diagnostics,
    end_to_end,
    evaluation,
    ingest,
    market,
    monitoring,
    other_properties,
    preparation,
    profiling,
    refresh,
    scoring,
    staged,
    training,
)
from flatworth.streaming import estimates, listings

JOB_MODULES = (
    ingest,
    audit,
    cleaning,
    profiling,
    market,
    preparation,
    training,
    evaluation,
    diagnostics,
    end_to_end,
    staged,
    other_properties,
    scoring,
    monitoring,
    refresh,
    listings,
    estimates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public functions in `JOB_MODULES` that take `spark` and `data_dir` and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
