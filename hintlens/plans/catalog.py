"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from hintlens.plans import (
    answers,
    attempts,
    durations,
    effects,
    estimates,
    events,
    files,
    logs,
    models,
    streams,
)

TOPIC_MODULES = (
    attempts,
    durations,
    events,
    logs,
    files,
    answers,
    effects,
    estimates,
    models,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = TOPIC_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
