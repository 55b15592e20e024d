"""Queries that train machine learning models on the order history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import instant
from orderloom.model import Period
from orderloom.models import anomalies, forecast, outcomes, segments
from orderloom.operators.export import with_totals
from orderloom.operators.sales import seller_scorecard
from orderloom.operators.versions import get_winning_orders
from orderloom.plans.defaults import DEFAULT_PERIOD, open_output_store
from orderloom.scaling.scratch import materialize
from orderloom.sources.folder import DataFolder

DEFAULT_TRAINING_END = datetime(2025, 5, 1)


def _split_by_date(
    data: DataFolder, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split orders at `training_end` into a training set and a scoring set."""
    totals = with_totals(get_winning_orders(data.versions), data.items)
    columns = (
        "order_id",
        "date",
        "channel",
        "seller_id",
        "status",
        "delivered_at",
        "items_count",
    )
    orders = materialize(totals.select(*columns))
    is_training = F.col("date") < instant(training_end)
    return orders.where(is_training), orders.where(~is_training)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train and save a cancellation model, then score orders from `training_end` onward."""
    training_df, scoring_df = _split_by_date(DataFolder(spark, data_dir), training_end)
    model = outcomes.train_cancellation_model(training_df)
    outcomes.save_model(
        open_output_store(spark, output), outcomes.CANCELLATION_MODEL, model
    )
    scored = outcomes.with_cancellation_risk(scoring_df, model)
    return scored.select(
        "order_id", outcomes.cancellation_label().alias("label"), "risk"
    )


def delivery_time_estimate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train and save a delivery time model, then score orders from `training_end` onward."""
    training_df, scoring_df = _split_by_date(DataFolder(spark, data_dir), training_end)
    model = outcomes.train_delivery_model(training_df)
    outcomes.save_model(
        open_output_store(spark, output), outcomes.DELIVERY_MODEL, model
    )
    actual = outcomes.delivery_hours().alias("actual_hours")
    return outcomes.with_predicted_hours(scoring_df, model).select(
        "order_id", actual, "predicted_hours"
    )


def order_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, days: int = 14
) -> DataFrame:
    """Return forecast and actual daily orders per channel for the period's last `days` days."""
    start = period.as_of.date() - timedelta(days=days)
    orders = get_winning_orders(DataFolder(spark, data_dir).versions)
    return forecast.forecast_volume(orders, start, days)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by cancellations, basket size and negative-margin rate."""
    scorecard = seller_scorecard(DataFolder(spark, data_dir).tables, period=None)
    return segments.segment_sellers(segments.build_seller_features(scorecard))


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save an anomaly detection model, then rank valid orders by anomaly score."""
    scored = anomalies.train_anomaly_model(
        open_output_store(spark, output), DataFolder(spark, data_dir).tables
    )
    return anomalies.rank_anomalies(scored.select("order_id", "flagged", "score"))
