"""Plan discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.plans import (
    airlines,
    baskets,
    classification,
    downloads,
    feed,
    loading,
    ratings,
    routes,
    words,
)

PLAN_MODULES = (
    downloads,
    loading,
    words,
    ratings,
    classification,
    airlines,
    baskets,
    routes,
    feed,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
