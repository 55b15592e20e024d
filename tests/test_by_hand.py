"""Query tests with hand-computed expected results, covering boundary values and ties.

Times are hour offsets from Monday, 2025-06-02. The period starts at -1464 and "now" is 696.
"""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.plans.catalog import QUERIES
from tests.awkward import write_tables
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

CUTOFF, NOW, SECOND = -1464, 696, 1 / 3600
SELLERS = [(1, "Oak"), (2, "Oak")]


def at(hours):
    return None if hours is None else datetime(2025, 6, 2) + timedelta(hours=hours)


def make_version(
    version_id,
    external_id,
    status="paid",
    placed=0,
    updated=0,
    delivered=None,
    seller=1,
    via="site",
):
    return (
        version_id,
        external_id,
        at(placed),
        via,
        seller,
        status,
        at(updated),
        at(delivered),
    )


def make_line(order_id, revenue, cost=0, sku="X", qty=1):
    return order_id, sku, qty, Decimal(str(revenue)), Decimal(str(cost))


def make_message(msg_id, hours, row):
    return msg_id, at(hours), *row


HISTORY = [
    make_version(1, "A", "created", seller=None),
    make_version(2, "A", "created", updated=2, seller=None),
    make_version(4, "A", "shipped", updated=5, seller=None),
    make_version(3, "A", "paid", updated=5, seller=None),
    make_version(5, "A", "shipped", updated=9),
    make_version(6, "a", "created", updated=1),
]

# Maps each query name to its input tables and expected rows.
CASES = {
    "order_history": (
        {"order_versions": HISTORY},
        [
            ("A", 1, "created", "site", None, 1, 2, at(0), at(5)),
            ("A", 2, "paid", "site", None, 3, 1, at(5), at(5)),
            ("A", 3, "shipped", "site", None, 4, 1, at(5), at(9)),
            ("A", 4, "shipped", "site", 1, 5, 1, at(9), None),
            ("a", 1, "created", "site", 1, 6, 1, at(1), None),
        ],
    ),
    "status_transitions": (
        {"order_versions": HISTORY},
        [
            ("created", "created", 1, 1, 2.0, 0.5),
            ("created", "paid", 1, 1, 3.0, 0.5),
            ("paid", "shipped", 1, 1, 0.0, 1.0),
            ("shipped", "shipped", 1, 1, 4.0, 1.0),
        ],
    ),
    "version_conflicts": (
        {
            "order_versions": [
                make_version(1, "A", "delivered", updated=1, delivered=5),
                make_version(2, "A", "delivered", updated=3, delivered=5),
                make_version(3, "A", "cancelled", updated=2),
                make_version(4, "A", "paid", updated=1),
                *(make_version(5, "B", updated=1), make_version(6, "B", updated=2)),
                *(
                    make_version(7, "C", updated=1, seller=None),
                    make_version(8, "C", updated=2),
                ),
            ]
        },
        [("A", 1, 4, 1, 1, 1, 1, 1), ("C", 8, 2, 1, 1, 2, 0, 0)],
    ),
    "reentered_orders": (
        {
            "order_versions": [
                *(
                    make_version(1, "A"),
                    make_version(2, "B", placed=1),
                    make_version(3, "C", placed=2 + SECOND),
                ),
                *(
                    make_version(4, "D", placed=2 + SECOND),
                    make_version(5, "E"),
                    make_version(6, "F", seller=2),
                ),
            ],
            "order_items": [
                make_line(order_id, 7, cost=order_id)
                for order_id in (1, 2, 3, 4, 5, 5, 6)
            ],
        },
        [(2, "B", 1, "A", 3600, 7.0), (4, "D", 3, "C", 0, 7.0)],
    ),
    "sales_rollup": (
        {
            "order_versions": [
                *(make_version(1, "A", placed=CUTOFF), make_version(2, "B", seller=2)),
                *(
                    make_version(3, "C", seller=9, via="ozon"),
                    make_version(4, "D", placed=CUTOFF - SECOND),
                ),
            ],
            "order_items": [
                make_line(1, 10, 4),
                make_line(1, 10, 4),
                make_line(3, 0, 5),
                make_line(4, 99),
            ],
        },
        [
            ("channel_seller", "site", "Oak", 20.0, 8.0, 12.0, 2, 2, 0.6),
            ("channel_seller", "ozon", None, 0.0, 5.0, -5.0, 1, 1, None),
            ("channel", "site", None, 20.0, 8.0, 12.0, 2, 2, 0.6),
            ("channel", "ozon", None, 0.0, 5.0, -5.0, 1, 1, None),
            ("seller", None, "Oak", 20.0, 8.0, 12.0, 2, 2, 0.6),
            ("seller", None, None, 0.0, 5.0, -5.0, 1, 1, None),
            ("total", None, None, 20.0, 13.0, 7.0, 3, 3, 0.35),
        ],
    ),
    "funnel_by_cohort": (
        {
            "order_versions": [
                make_version(1, "A", "cancelled", placed=-1),
                make_version(2, "A", "delivered", placed=10, delivered=167),
                make_version(3, "B", "delivered", delivered=168 + SECOND),
                *(
                    make_version(4, "C", "delivered"),
                    make_version(5, "D", "shipped", delivered=1),
                ),
            ]
        },
        [
            (date(2025, 5, 26), 1, 1, 1, 1, 1, 1, 1, 1, 1),
            (date(2025, 6, 2), 3, 2, 2, 3, 2, 0, 0, 1, 1),
        ],
    ),
    "daily_backlog": (
        {
            "order_versions": [
                make_version(1, "A", delivered=48),
                make_version(2, "B", "cancelled", placed=24 - SECOND, updated=-30),
                make_version(3, "C", placed=72),
            ]
        },
        [
            ("site", date(2025, 6, day), *counts)
            for day, *counts in ((2, 2, 1, 1), (3, 0, 0, 1), (4, 0, 1, 0), (5, 1, 0, 1))
        ],
    ),
    "delivery_lead_times": (
        {
            "order_versions": [
                make_version(n, str(n), delivered=n) for n in (-1, 0, 1, 2, 9)
            ]
        },
        [("site", "Oak", 4, 3.0, 1.0, 9.0, 9.0)],
    ),
    "open_order_aging": (
        {
            "order_versions": [
                *(
                    make_version(n, str(n), updated=NOW - n)
                    for n in (-4, 167, 168, 719, 720)
                ),
                *(make_version(1, "A", delivered=1), make_version(2, "B", "cancelled")),
            ],
            "order_items": [make_line(168, 5), make_line(168, 5)],
        },
        [
            (1, "paid", "under_7d", 2, 0.0, at(NOW - 167)),
            (1, "paid", "under_30d", 2, 10.0, at(NOW - 719)),
            (1, "paid", "older", 1, 0.0, at(NOW - 720)),
        ],
    ),
    "sku_abc_classes": (
        {
            "order_versions": [make_version(1, "A")],
            "order_items": [
                make_line(1, revenue, sku=sku)
                for sku, revenue in {
                    "a": 50,
                    "c": 15,
                    "b": 15,
                    "B": 15,
                    "d": 5,
                    "e": 0,
                }.items()
            ],
        },
        [
            *(
                ("a", 50.0, 1, 0.5, "A"),
                ("B", 15.0, 2, 0.65, "A"),
                ("b", 15.0, 3, 0.8, "A"),
            ),
            *(
                ("c", 15.0, 4, 0.95, "B"),
                ("d", 5.0, 5, 1.0, "C"),
                ("e", 0.0, 6, None, "C"),
            ),
        ],
    ),
    "price_outliers": (
        {
            "order_versions": [make_version(1, "A")],
            "order_items": [
                *(make_line(1, price) for price in (4.99, 5, 10, 10, 20, 20.01)),
                *(make_line(1, 30, qty=3), make_line(1, 900, qty=0)),
                *(make_line(1, price, sku="Y") for price in (1, 1, 1, 100)),
            ],
        },
        [(1, "X", 1, 4.99, 4.99, 10.0), (1, "X", 1, 20.01, 20.01, 10.0)],
    ),
    "upsert_order_versions": (
        {
            "order_versions": [
                make_version(1, "A", updated=9),
                make_version(2, "B"),
                make_version(3, "C"),
            ],
            "order_feed": [
                *(
                    make_message(12, 1, make_version(1, "early")),
                    make_message(10, 2, make_version(1, "tied")),
                ),
                *(
                    make_message(11, 2, make_version(1, "A", seller=None)),
                    make_message(13, 0, make_version(2, "B")),
                ),
                *(
                    make_message(14, 0, make_version(3, None)),
                    make_message(15, 0, make_version(4, "")),
                ),
            ],
        },
        [
            *(
                (*make_version(1, "A", seller=None), "updated"),
                (*make_version(2, "B"), "unchanged"),
            ),
            *((*make_version(3, "C"), "unchanged"), (*make_version(4, ""), "inserted")),
        ],
    ),
    "merge_current_orders": (
        {
            "order_versions": [
                *(
                    make_version(1, "A"),
                    make_version(2, "A", updated=2),
                    make_version(3, "C"),
                    make_version(4, "B"),
                ),
            ],
            "order_feed": [
                make_message(1, 0, make_version(2, "D", updated=2)),
                make_message(2, 0, make_version(4, "C")),
            ],
        },
        [
            *((*make_version(1, "A"), "updated"), (*make_version(4, "B"), "deleted")),
            *(
                (*make_version(3, "C"), "unchanged"),
                (*make_version(2, "D", updated=2), "inserted"),
            ),
        ],
    ),
    "archive_closed_orders": (
        {
            "order_versions": [
                make_version(1, "A", placed=CUTOFF - SECOND, delivered=0),
                make_version(2, "A", placed=CUTOFF - 25),
                make_version(3, "B", "cancelled", placed=CUTOFF - 25),
                *(
                    make_version(4, "C", placed=-2000, delivered=0),
                    make_version(5, "C", placed=CUTOFF),
                ),
                make_version(6, "D", "delivered", placed=-2000),
            ],
            "order_items": [
                make_line(2, 3),
                make_line(2, 3),
                make_line(4, 1),
                make_line(99, 1),
            ],
        },
        [
            (1, "A", "archive", date(2025, 4, 1), 0, 0.0),
            (2, "A", "archive", date(2025, 4, 1), 2, 6.0),
            (3, "B", "archive", date(2025, 3, 1), 0, 0.0),
            *((4, "C", "live", None, 1, 1.0), (5, "C", "live", None, 0, 0.0)),
            (6, "D", "live", None, 0, 0.0),
        ],
    ),
    "stream_hourly_activity": (
        {
            "order_feed": [
                *[make_message(1, 1, make_version(1, "A", "created"))] * 2,
                make_message(
                    2, 2, make_version(1, "A", "cancelled", updated=1 - SECOND)
                ),
                make_message(3, 1, make_version(2, "A", "delivered", updated=1)),
                make_message(4, 0, make_version(3, None)),
            ]
        },
        [(at(0), "site", 2, 1, 1, 0, 1, 1), (at(1), "site", 1, 1, 0, 1, 0, 0)],
    ),
    "stream_line_alerts": (
        {
            "item_feed": [
                *[make_message(1, 0, make_line(1, 1, 2, qty=0))] * 2,
                make_message(2, 18, make_line(1, 1, 2)),
                *(
                    make_message(3, 24, make_line(1, 2, 2)),
                    make_message(4, 5, make_line(1, 2, 2)),
                ),
            ]
        },
        [(at(0), "X", 3, 1, 2, 2)],
    ),
    "stream_stalled_orders": (
        {
            "order_feed": [
                *(
                    make_message(1, 0, make_version(1, "A")),
                    make_message(2, 48, make_version(2, "A")),
                ),
                make_message(3, 96 + SECOND, make_version(3, "A", "delivered")),
                *(
                    make_message(5, 0, make_version(4, "B", "cancelled")),
                    make_message(4, 0, make_version(5, "B")),
                ),
                *(
                    make_message(6, 48 + SECOND, make_version(6, "C")),
                    make_message(7, 48, make_version(7, "D")),
                ),
            ]
        },
        [(2, "A", "paid", at(96), at(96 + SECOND)), (7, "D", "paid", at(96), None)],
    ),
    "stream_order_lines": (
        {
            "order_feed": [
                make_message(1, 1, make_version(1, "A")),
                make_message(2, 3, make_version(1, "B", seller=9)),
            ],
            "item_feed": [
                make_message(1, 2, make_line(1, 5, 1)),
                make_message(2, 4 + SECOND, make_line(1, 5, 1)),
            ],
        },
        [
            (1, 1, 1, "A", "site", "Oak", "paid", "X", 1, 5.0, 4.0),
            (1, 2, 1, "B", "site", None, "paid", "X", 1, 5.0, 4.0),
            (2, None, 1, None, None, None, None, "X", 1, 5.0, 4.0),
        ],
    ),
    "stream_sales_summary": (
        {
            "order_feed": [
                *(
                    make_message(1, 0, make_version(1, "A")),
                    make_message(2, 0, make_version(2, "A")),
                ),
                make_message(
                    3, 0, make_version(3, "A", placed=CUTOFF - SECOND, delivered=0)
                ),
                *(
                    make_message(4, 0, make_version(4, "B", seller=2)),
                    make_message(5, 0, make_version(5, "C", seller=9)),
                ),
            ],
            "item_feed": [
                make_message(n, -500, make_line(n, 10 * n, 1)) for n in (1, 1, 2, 3, 5)
            ],
        },
        [("site", "Oak", 10.0, 1.0, 9.0, 1, 2)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    result_df = QUERIES[name](spark, write_tables(tmp_path, sellers=SELLERS, **tables))
    assert_same_rows(collect_rows(result_df), expected)
