"""Incremental counts over the order feed. Cost scales with micro-batch size, not with history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.columns import matching_labels
from orderloom.functions.times import truncate_to_hour, hours_interval
from orderloom.model import ORDER_FEED, STAGES
from orderloom.operators.funnel import conversion_ratios, reached_stages, status_flags
from orderloom.operators.messages import complete_messages
from orderloom.sources.store import Commit
from orderloom.streaming.runner import (
    deduplicate_by_aggregation,
    start_stream,
    materialize_batch,
)

FUNNEL = "funnel"
HOURLY_ACTIVITY = "hourly_activity"
_STAGE_COUNTS = "stage_counts"

# A message counts as late if `sent_at` is more than this many hours after `updated_at`.
LATE_AFTER_HOURS = 1


def track_funnel(
    order_messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `FUNNEL` table, counting each order key once per stage reached."""
    flagged = complete_messages(order_messages, ORDER_FEED).withColumns(status_flags())
    stage = F.explode(matching_labels({name: F.col(name) == 1 for name in STAGES}))
    order_stages = reached_stages(flagged).withColumn("stage", stage)
    distinct_order_stages = deduplicate_by_aggregation(
        order_stages.select("external_id", "stage")
    )

    def update_funnel(commit: Commit, batch: DataFrame) -> None:
        counts = batch.agg(
            *(F.count_if(F.col("stage") == name).alias(name) for name in STAGES)
        )
        commit.declare(_STAGE_COUNTS, counts.schema)
        commit.replace(_STAGE_COUNTS, _merge_counts(counts, commit.read(_STAGE_COUNTS)))
        commit.replace(FUNNEL, conversion_ratios(commit.read(_STAGE_COUNTS)))

    return start_stream(distinct_order_stages, folder, update_funnel, "update", every)


def track_hourly_activity(
    order_messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_ACTIVITY`: message and exact distinct key counts per hour and channel.

    Structured Streaming does not support distinct counts, so each key's first occurrence in an
    hour is emitted as a separate event and counted alongside the messages.
    """
    group_keys = ["hour_start", "channel"]
    valid_df = complete_messages(order_messages, ORDER_FEED)
    hourly_df = valid_df.withColumn("hour_start", truncate_to_hour(F.col("updated_at")))
    is_late = F.col("sent_at") - F.col("updated_at") > hours_interval(LATE_AFTER_HOURS)
    messages = hourly_df.select(*group_keys, "msg_id", "status", is_late.alias("late"))
    order_keys = hourly_df.select(*group_keys, "external_id")
    events = deduplicate_by_aggregation(
        messages.unionByName(order_keys, allowMissingColumns=True)
    )

    def update_hourly_counts(commit: Commit, batch: DataFrame) -> None:
        counts = batch.groupBy(group_keys).agg(
            F.count("msg_id").alias("message_count"),
            F.count("external_id").alias("key_count"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in ("created", "delivered", "cancelled")
            ),
            F.count_if("late").alias("late_count"),
        )
        commit.declare(HOURLY_ACTIVITY, counts.schema)
        counts = materialize_batch(commit, counts)
        stored_counts = commit.read(HOURLY_ACTIVITY).join(
            counts, group_keys, "left_semi"
        )
        commit.merge(
            HOURLY_ACTIVITY,
            _merge_counts(counts, stored_counts, *group_keys),
            group_keys,
        )

    return start_stream(events, folder, update_hourly_counts, "update", every)


def _merge_counts(
    batch_counts: DataFrame, stored_counts: DataFrame, *keys: str
) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in batch_counts.columns if name not in keys
    )
    return batch_counts.unionByName(stored_counts).groupBy(*keys).agg(*sums)
