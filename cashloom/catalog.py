"""Registry of plans by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cashloom.plans import (
    audit,
    changes,
    checks,
    compat,
    hierarchy,
    insights,
    learning,
    loads,
    repairs,
    reports,
    requests,
    streams,
    upkeep,
)

AREAS = (
    reports,
    requests,
    checks,
    loads,
    changes,
    upkeep,
    audit,
    repairs,
    streams,
    hierarchy,
    insights,
    learning,
    compat,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in AREAS
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
