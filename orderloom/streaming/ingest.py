"""Streaming ingestion of feed messages and files into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import total
from orderloom.jobs.load import append_records
from orderloom.jobs.merge import (
    CURRENT_ORDERS,
    merge_order_messages,
    rebuild_current_orders,
)
from orderloom.model import ORDER_FEED, ORDER_ITEMS, ORDERS, Table
from orderloom.operators.messages import with_missing_columns
from orderloom.sources.csv_files import CsvFiles, with_read_order
from orderloom.sources.store import Commit
from orderloom.streaming.runner import (
    deduplicate_stream,
    start_stream,
    materialize_batch,
)

LOADED_FILES = "loaded_files"


def ingest_messages(
    messages: DataFrame, feed: Table, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and append them to the feed's table, quarantining incomplete ones."""

    def route_batch(commit: Commit, batch: DataFrame) -> None:
        target_table = F.when(F.isnull("missing_columns"), feed.name).otherwise(
            feed.quarantine
        )
        commit.route(
            batch,
            target_table,
            {feed.name: feed.columns, feed.quarantine: batch.columns},
        )

    deduplicated = with_missing_columns(deduplicate_stream(messages, "msg_id"), feed)
    return start_stream(deduplicated, folder, route_batch, every=every)


def load_item_files(
    csv_stream: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load order line files from `DataFolder.csv_stream` and log each in `LOADED_FILES`."""

    def load_batch(commit: Commit, batch: DataFrame) -> None:
        if "line_no" in batch.columns:
            files = CsvFiles.from_lines(materialize_batch(commit, batch))
        else:
            files = CsvFiles.from_blocks(
                materialize_batch(commit, with_read_order(batch))
            )
        accepted, rejected = append_records(commit, ORDER_ITEMS, files)
        commit.append(LOADED_FILES, _build_file_log(files, accepted, rejected))

    return start_stream(csv_stream, folder, load_batch, every=every)


def _build_file_log(
    files: CsvFiles, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Summarize load results per file, using the headers to include files with no records."""
    return (
        files.headers.select("file_name")
        .unionByName(accepted.select("file_name", "revenue"), allowMissingColumns=True)
        .unionByName(rejected.select("file_name", "verdict"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("revenue").alias("accepted_count"),
            F.count("verdict").alias("rejected_count"),
            total("revenue").alias("revenue_sum"),
        )
    )


def track_current_orders(
    order_messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the order versions and `CURRENT_ORDERS`. The store may be seeded by a full load.

    Superseded versions are retained because a correction can make any of them current again.
    """

    def merge_batch(commit: Commit, batch: DataFrame) -> None:
        if ORDERS.name in commit and CURRENT_ORDERS not in commit:
            rebuild_current_orders(commit)
        commit.declare(CURRENT_ORDERS, ORDER_FEED.schema)
        merge_order_messages(commit, materialize_batch(commit, batch))

    return start_stream(order_messages, folder, merge_batch, every=every)
