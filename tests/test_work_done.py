"""Tests that check job I/O volume using executor metrics. These tests run in isolation."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from orderloom.model import ORDERS
from orderloom.plans.catalog import QUERIES
from orderloom.scaling.skew import GROUP_ROWS_SETTING
from orderloom.session import side_by_side
from orderloom.sources.store import TableStore
from tests.awkward import write_table
from tests.comparing import collect_rows

STREAMS = (
    "stream_current_orders",
    "stream_sales_summary",
    "stream_stalled_orders",
    "stream_order_lines",
)

PERIOD_REPORTS = (
    "sales_summary",
    "channel_margin",
    "quality_gate",
    "check_qty",
    "check_margin",
    "check_missing_refs",
    "check_repeated_keys",
    "issue_log",
    "top_skus_per_seller",
    "sku_abc_classes",
    "approx_margin_quantiles",
)


def measure_counter_delta(spark, counter_name, action):
    """Run `action` and return the increase in the named executor counter."""
    source = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counter = source.metricRegistry().counter(counter_name)
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def order(order_id, placed_at):
    return order_id, f"K{order_id}", placed_at, "site", 1, "paid", placed_at, None


def make_line(order_id):
    return order_id, "X", 1, Decimal(2), Decimal(1)


def send_batch(folder, batch_id, timestamps):
    """Write one order and one line item to the feeds for each order ID in `timestamps`."""
    envelopes = [
        (order_id + batch_id * 10**6, ts, order_id)
        for order_id, ts in timestamps.items()
    ]
    orders = [
        (*envelope, *order(order_id, envelope[1])) for *envelope, order_id in envelopes
    ]
    items = [(*envelope, *make_line(order_id)) for *envelope, order_id in envelopes]
    for feed, rows in (("order_feed", orders), ("item_feed", items)):
        write_table(folder / f"{feed}.parquet/{batch_id}.parquet", feed, rows)


def test_large_lookup_collects_few_bytes_per_key(strained, tmp_path):
    num_keys = 200_000
    df = strained.range(2 * num_keys).selectExpr("id", "concat('K', id) AS name")
    store = TableStore(strained, str(tmp_path))
    with store.commit() as commit:
        commit.replace("names", df)
        commit.merge(
            "names", df.where("id < 10").selectExpr("id", "'K1' AS name"), ["id"]
        )

    def run_lookup():
        assert (
            store.lookup("names", df.where("id % 2 = 0").select("name")).count()
            == num_keys - 5
        )

    assert measure_counter_delta(strained, "resultSize", run_lookup) < 30 * num_keys


def test_period_reports_skip_old_line_item_files(strained, tmp_path):
    # Only the last ten orders are in the period. Pruning must keep the line for the lowest ID.
    orders = [order(n, datetime(2025 if n >= 90 else 2024, 6, 1)) for n in range(100)]
    write_table(tmp_path / "sellers.parquet", "sellers", [(2, "Oak")])
    write_table(tmp_path / "order_versions.parquet", "order_versions", orders)
    num_old_items = 50_000
    for name, ids in (
        ("old", [n % 90 for n in range(num_old_items)]),
        ("new", range(90, 100)),
    ):
        invalid_items = [(order_id, "X", 0, Decimal(1), Decimal(2)) for order_id in ids]
        write_table(
            tmp_path / f"order_items.parquet/{name}.parquet",
            "order_items",
            invalid_items,
        )

    results = {}

    def run_report(name):
        results[name] = collect_rows(QUERIES[name](strained, tmp_path))

    run_all = partial(side_by_side, strained, run_report, PERIOD_REPORTS)
    assert measure_counter_delta(strained, "recordsRead", run_all) < num_old_items
    assert sorted(row[0] for row in results["check_qty"]) == list(range(90, 100))
    assert len(results["issue_log"]) == 30
