"""Tests that synthetic tables follow the expected distributions regardless of partitioning."""

from datetime import datetime
from math import sqrt

import pandas as pd
import pytest

from orderloom import Period
from orderloom.operators import synthetic
from orderloom.operators.synthetic import DefectRates, generate_items, generate_versions
from orderloom.plans.synthetic import synth_order_items, synth_orders
from tests.comparing import collect_rows

pytestmark = pytest.mark.side_by_side

PERIOD = Period(90, datetime(2025, 7, 1))
HOUR = pd.Timedelta(hours=1)


def assert_share(mask, expected_share):
    expected_count = expected_share * len(mask)
    assert abs(mask.sum() - expected_count) <= 5 * sqrt(expected_count) + 5


def assert_uniform(values, choices):
    assert set(values) == set(choices)
    for choice in choices:
        assert_share(values == choice, 1 / len(choices))


def test_order_versions_match_expected_distributions(spark, samples):
    orders = (
        synth_orders(spark, samples / "sf0.1").toArrow().to_pandas().sort_values("id")
    )
    assert list(orders.id) == list(range(1, len(orders) + 1))
    assert orders.external_id.str.fullmatch(r"ORD-[1-9]\d{9}").all()
    assert_share(orders.external_id.duplicated(), 0.05)
    assert_uniform((orders.date - PERIOD.cutoff).dt.days, range(90))
    for channel, percent in {"site": 50, "ozon": 30, "b24": 20}.items():
        assert_share(orders.channel == channel, percent / 100)
    open_status_percents = {"shipped": 3, "prod_started": 4, "paid": 4, "created": 2}
    for status, percent in {
        "delivered": 72,
        "cancelled": 15,
        **open_status_percents,
    }.items():
        assert_share(orders.status == status, percent / 100)
        assert_share(
            (orders.status == status) & (orders.channel == "site"), percent / 200
        )
    assert_share(orders.seller_id > 30, 0.005)
    assert_uniform(orders.seller_id[orders.seller_id <= 30], range(1, 31))
    assert_uniform(orders.seller_id[orders.seller_id > 30], range(31, 34))

    assert (orders.delivered_at.notna() == (orders.status == "delivered")).all()
    undelivered = orders[orders.delivered_at.isna()]
    delivered = orders.dropna()
    assert_uniform((undelivered.updated_at - undelivered.date) / HOUR, range(1, 241))
    delivery_hours = (delivered.delivered_at - delivered.date) / HOUR
    assert_uniform(delivery_hours // 24, range(2, 31))
    assert_uniform(delivery_hours % 24, range(1, 13))
    update_lag = ((delivered.updated_at - delivered.delivered_at) / HOUR)[
        delivery_hours > 240
    ]
    assert_share(update_lag > 0, 0.3)
    assert_uniform(update_lag[update_lag > 0], range(1, 49))


def test_order_items_match_expected_distributions(spark, samples):
    items = synth_order_items(spark, samples / "sf0.1").toArrow().to_pandas()
    line_numbers = items.groupby("order_id").line_no
    assert (line_numbers.max() == line_numbers.nunique()).all()
    assert_uniform(line_numbers.size(), range(1, 6))
    assert items.sku.str.fullmatch(r"..-[1-9]\d{3}").all()
    assert_uniform(items.sku.str[:2], ["TB", "ST", "CH", "WD", "DR", "SH"])
    assert_share(items.qty <= 0, 0.01)
    assert_uniform(items.qty[items.qty <= 0], [0, -1])
    assert_share(items.revenue[items.qty < 0] == 0, 0.02)

    sold_items = items[items.qty > 0]
    assert_uniform(sold_items.qty, range(1, 6))
    assert_uniform(sold_items.cost / sold_items.qty, range(50, 501))
    markup_factor = (sold_items.revenue / sold_items.cost).round(3)
    assert (markup_factor.between(0.3, 0.9) | markup_factor.between(1.15, 1.7)).all()
    assert_share(markup_factor < 1, 0.02)
    assert_share(markup_factor > 1.425, 0.49)


def test_rows_depend_on_seed_but_not_on_size_or_partitioning(spark):
    small_df, large_df = (
        generate_versions(spark, "a", count, PERIOD) for count in (100, 777)
    )
    assert collect_rows(small_df) == collect_rows(large_df)[:100]
    assert collect_rows(small_df) != collect_rows(
        generate_versions(spark, "b", 100, PERIOD)
    )
    expected, actual = (
        collect_rows(generate_items(df, "a"))
        for df in (small_df, small_df.repartition(7))
    )
    assert sorted(expected) == sorted(actual)


def test_high_duplicate_rate_distributes_duplicates_across_earlier_keys(spark):
    versions = generate_versions(
        spark, "a", 100_000, PERIOD, DefectRates(repeated_key=0.9)
    )
    keys = versions.toArrow()["external_id"].to_pandas()
    assert_share(~keys.duplicated(), 0.1)
    assert_share(~keys.duplicated() & ~keys.duplicated().shift(fill_value=True), 0.01)
    assert keys.value_counts().max() < 200


def test_defects_can_be_disabled(spark):
    zero_rates = DefectRates(0, 0, 0, 0)
    _, versions, items = synthetic.generate_tables(spark, "a", 5000, PERIOD, zero_rates)
    assert (
        versions.where("seller_id <= 30").select("external_id").distinct().count()
        == 5000
    )
    assert items.where("qty <= 0 OR revenue < cost").isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        DefectRates(bad_quantity=2)
