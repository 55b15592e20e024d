"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in `columns` with its key, for use in `select` and `agg`."""
    return [expr.alias(name) for name, expr in columns.items()]


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so that downstream operators reuse its result instead of recomputing it.

    During predicate pushdown, Spark inlines a column's expression at every reference in the
    filter. Exploding a single-element array prevents this without changing the rows.
    """
    return F.explode(F.array(expr))


def null_column_names(names: Iterable[str]) -> Column:
    """Return the comma-separated `names` that are null in each row, or null if there are none."""
    null_names = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in names)
    )
    return F.nullif(null_names, F.lit(""))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true. Labels must not contain commas."""
    labels = F.concat_ws(
        ",", *(F.when(cond, label) for label, cond in conditions.items())
    )
    return F.split(F.nullif(labels, F.lit("")), ",")
