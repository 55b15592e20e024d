"""Rank and deduplicate order versions by precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import instant, descending_time_key
from orderloom.model import Period
from orderloom.scaling.windows import (
    with_window_measures,
    row_number,
    get_top_n_per_group,
)


def precedence_time() -> Column:
    """Return the timestamp used to rank versions: `delivered_at`, falling back to `updated_at`."""
    return F.coalesce("delivered_at", "updated_at")


def precedence_sort_keys() -> list[Column]:
    """Return ascending sort keys that put an order's highest-precedence version first.

    Versions with a delivery time rank first, regardless of status. Next comes the latest
    `precedence_time`, with ties broken by the lowest id.
    """
    return [
        F.col("delivered_at").isNull(),
        descending_time_key(precedence_time()),
        F.col("id"),
    ]


def order_grouping_keys() -> list[Column]:
    """Return the keys that group an order's versions in a sort.

    Spark speeds up sorting by comparing an eight-byte prefix of the first column. Business keys
    share most of that prefix, so a hash of the key goes first.
    """
    return [F.hash("external_id"), F.col("external_id")]


def in_period(period: Period) -> Column:
    """Return a predicate for versions dated at or after the cutoff, including future dates."""
    return F.col("date") >= instant(period.cutoff)


def get_winning_versions(
    versions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return the top-ranked version per `external_id`, first filtering to `period` if given."""
    candidates = versions if period is None else versions.where(in_period(period))
    return get_top_n_per_group(
        candidates, order_grouping_keys(), precedence_sort_keys()
    )


def get_winning_orders(versions: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the winning versions with `id` renamed to `order_id`, the join key for order lines."""
    return get_winning_versions(versions, period).withColumnRenamed("id", "order_id")


def rank_versions(versions: DataFrame) -> DataFrame:
    """Add `rn`, the precedence rank of each version within its order."""
    return with_window_measures(
        versions, ["external_id"], precedence_sort_keys(), rn=row_number()
    )
