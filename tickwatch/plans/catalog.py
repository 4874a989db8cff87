"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickwatch.plans import (
    baselines,
    changes,
    detection,
    episodes,
    estimates,
    ingest,
    installation,
    listings,
    quality,
    reports,
    storage,
    streams,
)

_PLAN_MODULES = (
    listings,
    ingest,
    changes,
    baselines,
    detection,
    episodes,
    reports,
    quality,
    estimates,
    storage,
    streams,
    installation,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
