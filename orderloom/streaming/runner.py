"""Write streams to a `TableStore` with exactly-once semantics.

Messages can arrive days late and must still be processed, so these streams use no watermark and
never evict state. State is kept in RocksDB, on disk rather than on the executor heap.
"""

from collections.abc import Callable, Iterator
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import files
from orderloom.model import ITEM_FEED, ORDER_FEED
from orderloom.operators.messages import complete_messages
from orderloom.scaling.scratch import materialize, scratch_scope
from orderloom.session import is_local, session_settings
from orderloom.sources.formats import read_folders
from orderloom.sources.store import Commit, TableStore

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns several processes per file.
_LOCAL_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# A query copies the session configuration at startup, so queries must start one at a time.
_start_lock = Lock()


def start_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of `stream` to the store in `folder` as one commit.

    If `every` is a trigger interval such as `"1 minute"`, the query runs until stopped. Otherwise,
    it processes all available data and this call blocks until it terminates. In both cases the
    query resumes from its checkpoint, and its tables are created even if no data has arrived.
    """
    spark = stream.sparkSession
    store = TableStore(spark, folder)
    checkpoint = f"{folder}/_checkpoint"
    if store.last_batch_id >= 0 and not files.exists(spark, checkpoint):
        raise RuntimeError(
            f"{folder} holds a stream's tables, but its checkpoint is gone"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch_id:
            # This batch is already committed, but must be re-evaluated to update the state stores.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit(batch_id) as commit:
            process_batch(commit, batch)

    def initialize_tables() -> None:
        if store.last_batch_id < 0:
            with scratch_scope(), store.commit() as commit:
                process_batch(commit, read_folders(spark, [], stream.schema))

    if every:
        initialize_tables()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _start_lock, session_settings(spark, _get_stream_settings(spark)):
        query = writer.start(checkpointLocation=checkpoint)
    if not every:
        query.awaitTermination()
        initialize_tables()
    return query


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, preferring session values over the defaults."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults |= _LOCAL_STATE_SETTINGS
        # State partitions are never coalesced, and the default of 200 is too high for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }


def deduplicate_by_aggregation(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it. Requires update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. However, no
    stateful operator can follow it, and its state stores entire rows.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    flagged = grouped.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("in_one_batch")
    )
    return flagged.where("in_one_batch").select(stream.columns)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by `keys`, in any output mode.

    Streaming `dropDuplicates` stores only the keys but has no map-side combine, so it would shuffle
    every copy of a row to one task. Exact duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def union_feeds(order_messages: DataFrame, item_messages: DataFrame) -> DataFrame:
    """Union and deduplicate the complete messages of both feeds, adding a `feed` source column."""
    orders, items = (
        complete_messages(messages, feed).withColumn("feed", F.lit(feed.name))
        for messages, feed in ((order_messages, ORDER_FEED), (item_messages, ITEM_FEED))
    )
    return deduplicate_stream(
        orders.unionByName(items, allowMissingColumns=True), "feed", "msg_id"
    )


def materialize_batch(commit: Commit, batch: DataFrame) -> DataFrame:
    """Materialize a micro-batch so it can be reused without re-running stateful operators.

    The result is read in the store's session because AQE is disabled in a stateful query's session.
    """
    return materialize(batch, reader=commit.spark)
