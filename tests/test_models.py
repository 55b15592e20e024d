"""Tests that models outperform simple baselines on held-out orders and are reproducible."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from orderloom.models import anomalies, forecast, outcomes, segments
from orderloom.plans import learning
from orderloom.plans.shared_sql import FULL_EXPORT, WINNERS
from orderloom.sources.folder import DataFolder
from orderloom.sources.store import TableStore
from tests.awkward import write_tables
from tests.comparing import assert_same_rows, connect, make_df, collect_rows

pytestmark = pytest.mark.side_by_side

FEATURE_SCHEMA = (
    "seller_id bigint, cancel_rate double, items_per_order double, loss_rate double"
)
TOTALS_SCHEMA = "seller_id bigint, channel string, items_count bigint, status string"


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


def get_holdout_rows(predictions_df, folder, target_expr):
    """Join predictions to the actual target (`truth`) and the seller's training mean (`baseline`)."""
    with connect(folder) as conn:
        expected_pdf = conn.execute(f"""
            SELECT id AS order_id, truth,
                   coalesce(if(seller_id IS NULL, NULL, avg(past) OVER (PARTITION BY seller_id)),
                            avg(past) OVER ()) AS baseline
            FROM (SELECT *, ({target_expr})::DOUBLE AS truth, if(date < '2025-05-01', truth, NULL) past
                  FROM {WINNERS})
            QUALIFY date >= '2025-05-01'""").df()
    scored_pdf = predictions_df.toArrow().to_pandas()
    assert sorted(scored_pdf.order_id) == sorted(expected_pdf.order_id)
    return scored_pdf.merge(expected_pdf, on="order_id")


def area_under_roc(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_cancellation_model_beats_seller_baseline_and_can_be_loaded(
    spark, folder, tmp_path
):
    target_expr = "CASE status WHEN 'cancelled' THEN 1 WHEN 'delivered' THEN 0 END"
    holdout = get_holdout_rows(
        learning.cancellation_risk(spark, folder, tmp_path), folder, target_expr
    )
    np.testing.assert_array_equal(holdout.label, holdout.truth)
    assert holdout.risk.between(0, 1).all()
    labeled = holdout.dropna()
    assert area_under_roc(labeled.risk, labeled.truth) > area_under_roc(
        labeled.baseline, labeled.truth
    )

    model = outcomes.load_model(
        TableStore(spark, str(tmp_path)), outcomes.CANCELLATION_MODEL
    )
    unseen_df = make_df(
        spark, [(-1, "new", 0, ""), (None, "", 10**9, "")], TOTALS_SCHEMA
    )
    scored_df = outcomes.with_cancellation_risk(unseen_df, model)
    assert all(0 < row[-1] < 1 for row in collect_rows(scored_df))


def test_delivery_time_model_beats_seller_baseline(spark, folder):
    target_expr = "if(delivered_at >= date, epoch(delivered_at - date) / 3600, NULL)"
    holdout = get_holdout_rows(
        learning.delivery_time_estimate(spark, folder), folder, target_expr
    )
    np.testing.assert_allclose(holdout.actual_hours, holdout.truth)
    assert holdout.predicted_hours.between(0, 10_000).all()
    mae = (holdout.predicted_hours - holdout.truth).abs().mean()
    assert mae < (holdout.baseline - holdout.truth).abs().mean()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (learning.cancellation_risk, "risk"),
        (learning.delivery_time_estimate, "predicted_hours"),
        (learning.order_volume_forecast, "forecast_orders"),
        (learning.seller_segments, "segment"),
        (learning.order_anomaly_scores, "score"),
    ],
)
def test_predictions_are_finite_on_edge_case_tables(strained, hostile, query, column):
    values = [
        value for (value,) in collect_rows(query(strained, hostile).select(column))
    ]
    assert values and all(0 <= value < np.inf for value in values)


def test_single_class_training_succeeds_and_is_independent_of_partitioning(spark):
    rows = [(i % 7, "site", i % 4, "delivered") for i in range(200)]
    totals_df = make_df(spark, rows, TOTALS_SCHEMA)
    first, second = (
        collect_rows(
            outcomes.with_cancellation_risk(
                totals_df, outcomes.train_cancellation_model(train_df)
            )
        )
        for train_df in (totals_df.coalesce(1), totals_df.repartition(5))
    )
    assert first == second and all(0 <= row[-1] < 0.01 for row in first)


def test_outcome_models_handle_high_cardinality_seller_ids(spark, tmp_path):
    rng, versions = np.random.default_rng(0), []
    cancel_rates = rng.beta(1, 3, 6000)
    delivery_days = rng.uniform(2, 20, 6000)
    for order_id, seller_id in enumerate(rng.integers(0, 6000, 120_000).tolist()):
        placed_at = datetime(2025, 4 if order_id % 4 else 5, 1)
        delivered_at = placed_at + timedelta(
            days=delivery_days[seller_id] * rng.uniform(0.7, 1.3)
        )
        outcome = (
            ("cancelled", None)
            if rng.random() < cancel_rates[seller_id]
            else ("delivered", delivered_at)
        )
        versions.append(
            (
                order_id,
                f"K{order_id}",
                placed_at,
                "site",
                seller_id,
                outcome[0],
                placed_at,
                outcome[1],
            )
        )
    folder = write_tables(tmp_path, order_versions=versions)

    holdout = get_holdout_rows(
        learning.cancellation_risk(spark, folder), folder, "status = 'cancelled'"
    )
    assert (
        area_under_roc(holdout.risk, holdout.truth)
        > area_under_roc(holdout.baseline, holdout.truth) - 0.01
    )
    target_expr = "epoch(delivered_at - date) / 3600"
    holdout = get_holdout_rows(
        learning.delivery_time_estimate(spark, folder), folder, target_expr
    )
    mae = (holdout.predicted_hours - holdout.truth).abs().mean()
    assert mae < 1.02 * (holdout.baseline - holdout.truth).abs().mean()


def test_forecast_gives_oldest_weeks_small_nonzero_weight(spark):
    start = datetime(2025, 6, 17)
    order_days = [
        (channel, day) for channel in ("even", "slowed") for day in range(-280, 0)
    ] * 10
    order_days += [("slowed", day) for day in range(-280, -250)] * 5
    rows = [(channel, start + timedelta(days=day)) for channel, day in order_days]
    orders_df = make_df(spark, rows, "channel string, date timestamp_ntz")
    forecasts = {
        row[0]: row[-1]
        for row in collect_rows(forecast.forecast_volume(orders_df, start.date(), 1))
    }
    assert forecasts["even"] == 10 and 9 < forecasts["slowed"] < 10


def test_forecast_error_is_within_fifteen_percent(spark, folder):
    rows = collect_rows(learning.order_volume_forecast(spark, folder))
    with connect(folder) as conn:
        daily_counts = conn.sql(
            f"SELECT channel, date::DATE, count(*) FROM {WINNERS} GROUP BY ALL"
        )
        actual = {
            (channel, day): count for channel, day, count in daily_counts.fetchall()
        }
    days = [date(2025, 6, 17) + timedelta(days=offset) for offset in range(14)]
    channels = {channel for channel, day in actual if day < days[0]}
    expected = [
        (channel, day, actual.get((channel, day), 0))
        for channel in channels
        for day in days
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert sum(abs(row[2] - row[3]) for row in rows) <= 0.15 * sum(
        row[2] for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    start = datetime(2025, 6, 17)
    order_days = [("steady", day) for day in range(-70, 0) for _ in range(1 + day % 7)]
    order_days += [("steady", 3)] * 50 + [
        ("closed", -400),
        ("young", -1),
        ("unborn", 0),
    ]
    rows = [(channel, start + timedelta(days=day)) for channel, day in order_days]
    orders_df = make_df(spark, rows, "channel string, date timestamp_ntz")
    by_channel = {}
    for channel, *_, count in sorted(
        collect_rows(forecast.forecast_volume(orders_df, start.date(), 7))
    ):
        by_channel.setdefault(channel, []).append(count)
    assert by_channel == {
        "steady": [*range(1, 8)],
        "closed": [0] * 7,
        "young": [0] * 6 + [1],
    }


def test_kmeans_segments_converge_and_are_deterministic(spark, strained, folder):
    rows = sorted(collect_rows(learning.seller_segments(spark, folder)))
    with connect(folder) as conn:
        expected = conn.execute(f"""
            SELECT seller_id,
                   count(DISTINCT order_id) FILTER (status = 'cancelled')
                       / count(DISTINCT order_id),
                   count(sku) / count(DISTINCT order_id), count(*) FILTER (margin < 0) / count(sku)
            FROM {FULL_EXPORT} WHERE seller IS NOT NULL GROUP BY seller_id
            HAVING count(DISTINCT order_id) >= 10 AND count(sku) > 0""").fetchall()
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    nearest_labels = (
        np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert (nearest_labels == labels).all()

    reordered_df = make_df(
        strained, [row[:4] for row in reversed(rows)], FEATURE_SCHEMA
    )
    assert sorted(collect_rows(segments.segment_sellers(reordered_df))) == rows


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    features_df = make_df(
        spark, [(n, 0.1, 1.0 + n % 3, 0.0) for n in range(9)], FEATURE_SCHEMA
    )
    assert [
        row[4] for row in sorted(collect_rows(segments.segment_sellers(features_df)))
    ] == [1, 2, 3] * 3


def test_orders_with_tenfold_prices_rank_among_top_anomalies(spark, folder):
    ranked_df = learning.order_anomaly_scores(spark, folder)[
        "order_id", "anomaly_rank"
    ].dropna()
    ranks = dict(collect_rows(ranked_df))
    with connect(folder) as conn:
        overpriced = conn.sql(
            "SELECT order_id FROM order_items WHERE revenue > 8 * cost"
        )
        relative_ranks = [
            ranks[order_id] / len(ranks)
            for (order_id,) in overpriced.fetchall()
            if order_id in ranks
        ]
    assert len(relative_ranks) > 10 and np.quantile(relative_ranks, 0.9) < 0.05


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_most_overpriced_and_oversized_orders_rank_in_top_five_percent(
    spark, samples, size
):
    scores = learning.order_anomaly_scores(spark, samples / size).toArrow().to_pandas()
    with connect(samples / size) as conn:
        ground_truth = conn.execute(f"""
            SELECT order_id, bool_or(qty < 1 OR margin < 0 OR seller IS NULL OR channel = '')
                             IS TRUE AS faulty,
                   bool_or(price > 5 * usual AND usual > 0 AND lines >= 5) IS TRUE AS overpriced,
                   bool_or(qty > 5 * usual_qty) IS TRUE AS oversized
            FROM (SELECT *, if(qty > 0, revenue / qty, NULL) AS price,
                         median(price) OVER (PARTITION BY sku) AS usual,
                         count(price) OVER (PARTITION BY sku) AS lines,
                         median(qty) FILTER (qty > 0) OVER () AS usual_qty
                  FROM {FULL_EXPORT})
            GROUP BY order_id""").df()
    assert sorted(scores.order_id) == sorted(ground_truth.order_id)
    scores = scores.merge(ground_truth).sort_values(
        ["score", "order_id"], ascending=[False, True]
    )
    assert (scores.flagged == scores.faulty).all() and scores.anomaly_rank[
        scores.flagged
    ].isna().all()
    ranked = scores[~scores.flagged]
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    is_top_ranked = ranked.anomaly_rank <= len(ranked) / 20
    assert (
        is_top_ranked[ranked.overpriced].mean() >= 0.9
        and is_top_ranked[ranked.oversized].mean() >= 0.6
    )


def test_injected_anomalies_rank_first_and_saved_model_scores_new_data(spark, tmp_path):
    placed_at = datetime(2025, 5, 1)
    versions = {
        n: (
            n,
            f"K{n}",
            placed_at,
            "site",
            1,
            "delivered",
            placed_at,
            placed_at + timedelta(days=5),
        )
        for n in range(300)
    }
    items = {n: (n, "TB-1", 1, Decimal(150), Decimal(100)) for n in range(300)}
    items[1] = (1, "TB-1", 1, Decimal(1500), Decimal(100))
    versions[2] = (*versions[2][:-1], placed_at - timedelta(days=1))
    items[3] = (3, "TB-1", -1, Decimal(-150), Decimal(-100))
    tables = {"sellers": [(1, "Oak")], "order_versions": versions.values()}
    write_tables(tmp_path, **tables, order_items=items.values())

    ranked_df = learning.order_anomaly_scores(spark, tmp_path, tmp_path / "model")
    ranks = dict(collect_rows(ranked_df["order_id", "anomaly_rank"]))
    assert ranks == {1: 1, 2: 2, 0: 3, 3: None} | {n: n for n in range(4, 300)}

    items[4] = (4, "NEW", 10**9, Decimal(150), Decimal(100))
    items[5] = (5, "NEW", 10**3, Decimal(150), Decimal(100))
    new_data = DataFolder(
        spark, write_tables(tmp_path / "new", **tables, order_items=items.values())
    )
    scored_df = anomalies.score_orders(
        TableStore(spark, f"{tmp_path}/model"), new_data.tables
    )
    rows = {row.order_id: row for row in scored_df.collect()}
    assert rows[4].score > rows[5].score > rows[1].score > rows[0].score == 0
    assert (rows[2].main_reason, rows[4].main_reason) == (
        "delivery_hours",
        "largest_qty",
    )
