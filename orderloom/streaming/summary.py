"""Incrementally maintain the sales summary by channel and seller from the order and item feeds.

Each business key contributes the amounts of its winning version. A micro-batch recomputes the
contributions of the affected keys, adds them to the summary and subtracts the previous ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.merge import merge_versions, winners_of
from orderloom.model import ITEM_FEED, ORDER_FEED, ORDERS, Period
from orderloom.operators.export import item_totals, with_seller
from orderloom.operators.sales import SUMMARY_FIGURES, add_up, sales_summary
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import materialize_if_large
from orderloom.sources.store import Commit
from orderloom.streaming.runner import union_feeds, start_stream, materialize_batch

SUMMARY = "summary"
_LINE_TOTALS = "line_totals"
_CONTRIBUTIONS = "contributions"
_BY_SELLER_ID = "summary_by_seller_id"

# Pin the types, as repeated aggregation would otherwise widen them with each batch.
_LINE_METRIC_TYPES = {
    "revenue_sum": "decimal(38,2)",
    "cost_sum": "decimal(38,2)",
    "margin_sum": "decimal(38,2)",
    "items_count": "bigint",
}


def track_sales_summary(
    order_messages: DataFrame,
    item_messages: DataFrame,
    sellers: DataFrame,
    period: Period,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `SUMMARY` for `period`. Each period needs its own folder."""

    def update_summary(commit: Commit, batch: DataFrame) -> None:
        batch = materialize_batch(commit, batch)
        changed_keys = merge_versions(
            commit, batch.where(F.col("feed") == ORDER_FEED.name)
        )
        updated_ids = _update_line_totals(
            commit, batch.where(F.col("feed") == ITEM_FEED.name)
        )
        item_keys = commit.lookup(ORDERS.name, updated_ids.toDF("id")).select(
            "external_id"
        )
        keys = materialize(changed_keys.unionByName(item_keys).distinct())

        delta = add_up(
            _replace_contributions(commit, keys, period), "channel", "seller_id"
        )
        commit.declare(_BY_SELLER_ID, delta.schema)
        totals = add_up(
            commit.read(_BY_SELLER_ID).unionByName(delta), "channel", "seller_id"
        )
        commit.replace(_BY_SELLER_ID, totals.where("orders_count > 0"))
        commit.replace(
            SUMMARY, sales_summary(with_seller(commit.read(_BY_SELLER_ID), sellers))
        )

    messages = union_feeds(order_messages, item_messages)
    return start_stream(messages, folder, update_summary, every=every)


def _update_line_totals(commit: Commit, items: DataFrame) -> DataFrame:
    """Add new lines to per-version totals, even for unseen versions; return their `order_id`s."""
    metrics = [
        F.col(name).cast(data_type) for name, data_type in _LINE_METRIC_TYPES.items()
    ]
    batch_totals = materialize_if_large(item_totals(items).select("order_id", *metrics))
    commit.declare(_LINE_TOTALS, batch_totals.schema)
    stored_totals = commit.lookup(_LINE_TOTALS, batch_totals.select("order_id"))
    sums = [F.sum(name).alias(name) for name in _LINE_METRIC_TYPES]
    totals = stored_totals.unionByName(batch_totals).groupBy("order_id").agg(*sums)
    return commit.merge(_LINE_TOTALS, totals, ["order_id"]).select("order_id")


def _replace_contributions(
    commit: Commit, keys: DataFrame, period: Period
) -> DataFrame:
    """Merge the current contributions of `keys`; return them with the previous ones negated."""
    winners = winners_of(commit, keys, period).withColumnRenamed("id", "order_id")
    winners = materialize_if_large(winners.dropna(subset="order_id"))
    totals = commit.lookup(_LINE_TOTALS, winners.select("order_id"))
    contributions = winners.join(totals, "order_id", "left").select(
        "external_id",
        "channel",
        "seller_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _LINE_METRIC_TYPES),
        F.lit(1).alias("orders_count"),
    )
    commit.declare(_CONTRIBUTIONS, contributions.schema)
    previous = commit.lookup(_CONTRIBUTIONS, keys)
    updates = keys.join(contributions, "external_id", "left")
    current = commit.merge(
        _CONTRIBUTIONS, updates, ["external_id"], removed=F.isnull("orders_count")
    )
    return current.unionByName(
        previous.withColumns({name: -F.col(name) for name in SUMMARY_FIGURES})
    )
