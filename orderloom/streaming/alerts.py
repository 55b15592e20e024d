"""Streaming alerts for SKUs with repeated data quality failures and for stalled orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import hours_interval, time_bucket_index
from orderloom.model import ITEM_FEED, OPEN_STATUSES, ORDER_FEED
from orderloom.operators.messages import complete_messages
from orderloom.operators.quality import BAD_QUANTITY, SOLD_BELOW_COST
from orderloom.scaling.scratch import materialize
from orderloom.sources.store import Commit
from orderloom.streaming.runner import deduplicate_stream, start_stream

LINE_ALERTS = "line_alerts"
STALLED_ORDERS = "stalled_orders"
_SPANS = "message_spans"
_SPAN_KEY = ["external_id", "span"]
_FEED_CLOCK = "feed_clock"


def alert_on_faulty_lines(
    item_messages: DataFrame, folder: str, every: str | None = None, min_faults: int = 2
) -> StreamingQuery:
    """Maintain `LINE_ALERTS`: SKUs with at least `min_faults` faulty lines in a window.

    Windows are 24 hours long and slide every 6 hours.
    """
    bad_quantity = BAD_QUANTITY.condition
    below_cost = SOLD_BELOW_COST.condition
    alerts = (
        deduplicate_stream(complete_messages(item_messages, ITEM_FEED), "msg_id")
        .groupBy(F.window("sent_at", "24 hours", "6 hours"), "sku")
        .agg(
            F.count("*").alias("items_count"),
            F.count_if(bad_quantity).alias(BAD_QUANTITY.name),
            F.count_if(below_cost).alias(SOLD_BELOW_COST.name),
            F.count_if(bad_quantity | below_cost).alias("faulty_count"),
        )
        .where(F.col("faulty_count") >= min_faults)
        .select(F.col("window.start").alias("span_start"), "*")
        .drop("window")
    )

    def upsert_alerts(commit: Commit, batch: DataFrame) -> None:
        commit.merge(LINE_ALERTS, batch, ["span_start", "sku"])

    return start_stream(alerts, folder, upsert_alerts, "update", every)


def alert_on_stalled_orders(
    order_messages: DataFrame,
    folder: str,
    every: str | None = None,
    timeout_hours: int = 48,
) -> StreamingQuery:
    """Maintain `STALLED_ORDERS`: open-order messages with no follow-up within `timeout_hours`.

    Timeouts use event time (the latest `sent_at` seen). A late message can retract an alert.

    Messages are grouped into buckets of `timeout_hours`. Within a bucket, only a key's last message
    can start a stall and only its first can end one, so state is limited to two messages per key
    and bucket, regardless of message volume.
    """
    buckets = (
        complete_messages(order_messages, ORDER_FEED)
        .groupBy(
            "external_id",
            time_bucket_index(F.col("sent_at"), timeout_hours).alias("span"),
        )
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max(F.struct("sent_at", "msg_id", "status")).alias("last"),
        )
        .select(*_SPAN_KEY, "first_sent", "last.*")
        .withColumn("deadline", F.col("sent_at") + hours_interval(timeout_hours))
    )
    return start_stream(buckets, folder, _update_stalled_orders, "update", every)


def _update_stalled_orders(commit: Commit, batch: DataFrame) -> None:
    """Re-evaluate alerts for keys with new messages or a newly expired deadline."""
    updates = commit.merge(_SPANS, batch, _SPAN_KEY)
    previous_time, current_time = _advance_clock(commit, updates)
    deadline = F.col("deadline")
    newly_expired = commit.lookup(
        _SPANS, (deadline >= previous_time) & (deadline < current_time)
    )
    affected_keys = materialize(
        updates.unionByName(newly_expired).select("external_id").distinct()
    )

    resumed_at = F.lead("first_sent").over(
        Window.partitionBy("external_id").orderBy("span")
    )
    candidates = commit.lookup(_SPANS, affected_keys).select(
        *_SPAN_KEY, "msg_id", "status", "deadline", resumed_at.alias("resumed_at")
    )
    timed_out = F.coalesce("resumed_at", current_time) > deadline
    is_stalled = F.col("status").isin(*OPEN_STATUSES) & timed_out
    commit.merge(STALLED_ORDERS, candidates, _SPAN_KEY, removed=~is_stalled)


def _advance_clock(commit: Commit, updates: DataFrame) -> tuple[Column, Column]:
    """Update the stored maximum `sent_at` and return its previous and new values."""
    event_times = updates.select("sent_at")
    commit.declare(_FEED_CLOCK, event_times.schema)
    previous = commit.read(_FEED_CLOCK)
    commit.replace(
        _FEED_CLOCK,
        previous.unionByName(event_times).agg(F.max("sent_at").alias("sent_at")),
    )
    return previous.scalar(), commit.read(_FEED_CLOCK).scalar()
