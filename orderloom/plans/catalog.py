"""Registry of all named queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.plans import (
    changes,
    delivery,
    estimates,
    funnel,
    learning,
    products,
    quality,
    reports,
    sales,
    streams,
    synthetic,
    versions,
)

_MODULES = (
    reports,
    delivery,
    versions,
    sales,
    funnel,
    quality,
    products,
    changes,
    streams,
    estimates,
    learning,
    synthetic,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
