"""Tests that streaming results are unaffected by batching, restarts, replays and interruptions."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from orderloom.model import ORDER_FEED, ORDERS
from orderloom.operators.export import order_export
from orderloom.plans import streams
from orderloom.plans.catalog import QUERIES
from orderloom.sources.folder import DataFolder
from orderloom.sources.store import TableStore
from orderloom.streaming import activity, ingest
from tests.awkward import make_edge_case_tables, write_table
from tests.comparing import assert_matches_sql, assert_same_rows, connect, collect_rows

pytestmark = pytest.mark.side_by_side

TABLES = make_edge_case_tables()
FEEDS = ("order_feed", "item_feed")
FEED_STREAMS = [
    name for name in QUERIES if name.startswith("stream_") and "csv" not in name
]


def simulate_stop_before_commit(output_dir, *commit_files):
    """Delete the given commit files to simulate a stream stopping just before writing them."""
    for commit_file in commit_files:
        path = output_dir / commit_file
        path.unlink()
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_stream_handles_late_messages_and_restarts(name, strained, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_table(input_dir / "sellers.parquet", "sellers", TABLES["sellers"])

    def process_and_verify_batch(batch_id):
        """Batch 0 contains only early messages. Duplicates may span batches."""
        for feed in FEEDS:
            batches = defaultdict(list)
            for index, row in enumerate(TABLES[feed]):
                batches[index % 3 or row[1].day // 4].append(row)
            write_table(
                input_dir / f"{feed}.parquet/{batch_id}.parquet",
                feed,
                batches[batch_id],
            )
        assert_matches_sql(
            QUERIES[name](strained, input_dir, output=output_dir), name, input_dir
        )

    process_and_verify_batch(0)
    simulate_stop_before_commit(output_dir, "_checkpoint/commits/0")
    process_and_verify_batch(1)
    simulate_stop_before_commit(
        output_dir, "_checkpoint/commits/1", "_commits/000000002.json"
    )
    process_and_verify_batch(2)


@pytest.mark.parametrize("name", [*FEED_STREAMS, "stream_csv_load"])
def test_stream_initializes_tables_before_any_file_arrives(name, spark, tmp_path):
    write_table(tmp_path / "sellers.parquet", "sellers", TABLES["sellers"])
    for landing_dir in ("order_feed.parquet", "item_feed.parquet", "order_items"):
        (tmp_path / landing_dir).mkdir()
    counts = [row[1:] for row in collect_rows(QUERIES[name](spark, tmp_path))]
    assert counts == ([(0, 0, 0.0)] * 5 if name == "stream_funnel" else [])


def test_stall_alert_fires_on_event_time_and_is_retracted_by_late_message(
    spark, tmp_path
):
    start = datetime(2025, 7, 1)

    def send_and_get_stalled_ids(msg_id, external_id, hours, status):
        sent_at = start + timedelta(hours=hours)
        message = (
            msg_id,
            sent_at,
            msg_id,
            external_id,
            start,
            "site",
            1,
            status,
            sent_at,
            None,
        )
        write_table(
            tmp_path / f"order_feed.parquet/{msg_id}.parquet", "order_feed", [message]
        )
        alerts_df = streams.stream_stalled_orders(spark, tmp_path, tmp_path / "out")
        return [row[0] for row in collect_rows(alerts_df)]

    assert send_and_get_stalled_ids(1, "A", 0, "paid") == []
    assert send_and_get_stalled_ids(2, "B", 49, "paid") == [1]
    assert send_and_get_stalled_ids(3, "A", 48, "delivered") == []


def test_csv_stream_loads_files_exactly_once(spark, hostile, tmp_path):
    lines_by_file = defaultdict(list)
    for file_name, _, line in TABLES["order_items_csv"]:
        lines_by_file[file_name].append(line)
    landing_dir = tmp_path / "in" / "order_items"
    output_dir = tmp_path / "out"
    landing_dir.mkdir(parents=True)
    for batch_id, file_names in enumerate(
        (list(lines_by_file)[2:], list(lines_by_file)[:2])
    ):
        for name in file_names:
            (landing_dir / name).write_text(
                "\n".join(lines_by_file[name]), encoding="utf-8"
            )
        load_log = collect_rows(
            streams.stream_csv_load(spark, landing_dir.parent, output_dir)
        )
        simulate_stop_before_commit(output_dir, f"_checkpoint/commits/{batch_id}")

    with connect(hostile) as conn:
        expected = conn.execute(streams.STREAM_CSV_LOAD_SQL).fetchall()
    assert_same_rows(
        [(path.rsplit("/")[-1], *counts) for path, *counts in load_log], expected
    )
    store = TableStore(spark, str(output_dir))
    assert store.read("order_items").count() == sum(row[1] for row in expected)
    assert store.read("order_items_quarantine").count() == sum(
        row[2] for row in expected
    )


def test_csv_stream_handles_multiline_fields_and_unbalanced_quotes(spark, tmp_path):
    text = 'order_id,sku,qty,revenue,cost\n1,TV 32",1,5,1\n2,"two\r\nlines",1,7,1\r\n3,X,1,9,"1'
    (tmp_path / "order_items.csv").write_text(text, newline="")
    (log_entry,) = collect_rows(
        streams.stream_csv_load(spark, tmp_path, tmp_path / "out")
    )
    stored_df = (
        TableStore(spark, f"{tmp_path}/out")
        .read("order_items")
        .select("line_no", "sku")
    )
    assert log_entry[1:] == (2, 1, 12.0)
    assert sorted(collect_rows(stored_df)) == [(2, 'TV 32"'), (3, "two\r\nlines")]


def test_running_stream_processes_new_messages(spark, tmp_path):
    feed_dir = tmp_path / "order_feed.parquet"
    feed_dir.mkdir()
    messages_df = DataFolder(spark, tmp_path).feed_stream(ORDER_FEED)
    query = activity.track_funnel(messages_df, f"{tmp_path}/out", every="1 second")
    try:
        for batch_id in (0, 1):
            write_table(
                tmp_path / "draft", "order_feed", TABLES["order_feed"][batch_id::2]
            )
            (tmp_path / "draft").rename(feed_dir / f"{batch_id}.parquet")
            while TableStore(spark, f"{tmp_path}/out").last_batch_id < batch_id:
                query.processAllAvailable()
            funnel_df = TableStore(spark, f"{tmp_path}/out").read(activity.FUNNEL)
            assert_matches_sql(funnel_df, "stream_funnel", tmp_path)
    finally:
        query.stop()


def test_heavily_duplicated_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path / "order_feed.parquet", "order_feed", TABLES["order_feed"][:2] * 20_000
    )
    messages_df = DataFolder(spark, tmp_path).feed_stream(ORDER_FEED)
    query = ingest.ingest_messages(messages_df, ORDER_FEED, f"{tmp_path}/out")
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 2 and state.customMetrics["numDroppedDuplicateRows"] < 20
    )


def test_stream_rejects_existing_tables_without_checkpoint(spark, samples, tmp_path):
    with TableStore(spark, str(tmp_path)).commit(batch_id=4):
        pass
    with pytest.raises(RuntimeError, match="checkpoint"):
        streams.stream_order_ingest(spark, samples / "sf0.001", tmp_path)
