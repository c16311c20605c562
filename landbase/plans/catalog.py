"""Catalog of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landbase.plans import (
    baseline,
    deliveries,
    editions,
    fieldwork,
    groundwater,
    integration,
    learning,
    quality,
    report,
    shapes,
    stages,
    streams,
    updates,
)

_MODULES = (
    baseline,
    stages,
    quality,
    deliveries,
    shapes,
    integration,
    report,
    editions,
    updates,
    fieldwork,
    groundwater,
    learning,
    streams,
)

# Every public function defined in these modules is a job, called with a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
