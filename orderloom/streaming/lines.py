"""Join the order line stream to the order version stream.

A stream-stream outer join requires a watermark, which would drop late messages, so both feeds are
persisted to tables instead. An unmatched line is stored as a pending row, which is deleted when
its order arrives.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import line_margin
from orderloom.functions.times import (
    hours_interval,
    hours_between,
    instant,
    time_bucket_index,
)
from orderloom.model import ITEM_FEED, ORDER_FEED
from orderloom.operators.export import with_seller
from orderloom.scaling.skew import (
    prepare_lookup,
    join_lookup,
    build_key_filter,
    materialize_if_large,
)
from orderloom.sources.store import Commit
from orderloom.streaming.runner import union_feeds, start_stream

MATCHED_LINES = "matched_lines"

# An item message and an order message match if they are sent at most this many hours apart.
MATCH_HOURS = 1


def match_order_lines(
    order_messages: DataFrame,
    item_messages: DataFrame,
    sellers: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `MATCHED_LINES`: one row per match, plus pending lines with null order columns."""

    def update_matched_lines(commit: Commit, batch: DataFrame) -> None:
        commit.declare(ITEM_FEED.name, ITEM_FEED.schema)
        old_items = commit.read(ITEM_FEED.name)
        columns_by_feed = {feed.name: feed.columns for feed in (ORDER_FEED, ITEM_FEED)}
        new_orders, new_items = commit.route(batch, F.col("feed"), columns_by_feed)

        candidate_orders = _find_match_candidates(
            commit.read(ORDER_FEED.name), "id", new_items, "order_id"
        )
        candidate_items = _find_match_candidates(
            old_items, "order_id", new_orders, "id"
        )
        new_item_matches = _join_items_to_orders(new_items, candidate_orders)
        old_item_matches = _join_items_to_orders(candidate_items, new_orders)
        matched = _build_matched_rows(
            new_item_matches.unionByName(old_item_matches), sellers
        )
        changes = _with_pending_rows(materialize_if_large(matched), new_items)
        commit.merge(
            MATCHED_LINES,
            changes,
            ["item_msg_id", "order_msg_id"],
            F.isnull("order_id"),
        )

    messages = union_feeds(order_messages, item_messages)
    return start_stream(messages, folder, update_matched_lines, every=every)


def _find_match_candidates(
    stored: DataFrame, stored_key: str, batch: DataFrame, batch_key: str
) -> DataFrame:
    """Filter `stored` messages to the order IDs and approximate time ranges found in `batch`.

    Timestamps are bucketed by log2 of their age, with one range per bucket, so a late message only
    reads files near its own timestamp. Literal bounds let the scan skip all other files.
    """
    (latest,) = batch.agg(F.max("sent_at")).first()
    if latest is None:
        return stored.limit(0)
    age_bucket = F.floor(F.log2(hours_between(F.col("sent_at"), instant(latest)) + 1))
    tolerance = hours_interval(MATCH_HOURS)
    ranges = (
        F.col("sent_at").between(instant(start) - tolerance, instant(end) + tolerance)
        for _, start, end in batch.groupBy(age_bucket)
        .agg(F.min("sent_at"), F.max("sent_at"))
        .collect()
    )
    return build_key_filter(batch.select(F.col(batch_key).alias(stored_key)))(
        stored.where(reduce(or_, ranges))
    )


def _with_pending_rows(matched: DataFrame, new_items: DataFrame) -> DataFrame:
    """Add pending rows for unmatched new items and key-only tombstones for matched older items."""
    items = _select_item_columns(new_items).drop("sent_at")
    pending = items.join(matched, "item_msg_id", "left_anti")
    tombstones = (
        matched.select("item_msg_id").distinct().join(items, "item_msg_id", "left_anti")
    )
    changes = matched.unionByName(pending, allowMissingColumns=True)
    return changes.unionByName(tombstones, allowMissingColumns=True)


def _select_item_columns(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("msg_id").alias("item_msg_id"),
        "sent_at",
        "order_id",
        "sku",
        "qty",
        "revenue",
        line_margin().alias("margin"),
    )


def _join_items_to_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join on order ID within `MATCH_HOURS`, bucketing by time to limit fan-out on hot keys."""
    time_bucket = time_bucket_index(F.col("sent_at"), MATCH_HOURS)
    versions = orders.select(
        F.col("msg_id").alias("order_msg_id"),
        F.col("sent_at").alias("order_sent_at"),
        F.col("id").alias("order_id"),
        "external_id",
        "channel",
        "seller_id",
        "status",
        F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("span"),
    )
    lines = _select_item_columns(items).withColumn("span", time_bucket)
    joined = join_lookup(lines, prepare_lookup(versions), "order_id", also_on=["span"])
    return joined.where(
        F.abs(F.col("sent_at") - F.col("order_sent_at")) <= hours_interval(MATCH_HOURS)
    )


def _build_matched_rows(matches: DataFrame, sellers: DataFrame) -> DataFrame:
    return with_seller(matches, sellers).select(
        "item_msg_id",
        "order_msg_id",
        "order_id",
        "external_id",
        "channel",
        "seller",
        "status",
        "sku",
        "qty",
        "revenue",
        "margin",
    )
