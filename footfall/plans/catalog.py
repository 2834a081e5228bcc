"""Registry of the built-in queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans import (
    audits,
    cleanup,
    dependencies,
    estimates,
    failures,
    history,
    learning,
    logs,
    references,
    traffic,
    trends,
    usage,
)

_TOPIC_MODULES = (
    logs,
    usage,
    history,
    failures,
    audits,
    cleanup,
    trends,
    references,
    dependencies,
    traffic,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules, keyed by name and in definition order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
