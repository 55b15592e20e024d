"""Predict order outcomes: cancellation risk and delivery time.

Both models are additive, with one effect per feature known at order time: channel, basket size and
seller. Effects are estimated by backfitting, each on the residuals of the others. They are stored
as tables and joined at scoring time, so the number of sellers is unbounded. Shrinkage pulls the
effects of rare values towards zero, and unseen values get an effect of zero.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import alias_columns
from orderloom.functions.times import hours_between
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup
from orderloom.session import side_by_side
from orderloom.sources.store import Snapshot, TableStore

CANCELLATION_MODEL = "cancellation_model"
DELIVERY_MODEL = "delivery_model"

# Inclusive lower bounds of the basket size buckets, in line items.
SIZE_BUCKET_BOUNDS = (1, 2, 3, 4, 5, 6, 8, 12, 24)

# Channel and basket size are correlated with seller, so refit them once seller effects are known.
_FITTING_ORDER = ("overall", "channel", "size", "seller", "channel", "size", "seller")
_TARGET_SCALE = 100_000

# Maps each feature name to a lookup table with `value` and `effect` columns.
Effects = Mapping[str, DataFrame]


@dataclass(frozen=True)
class _LinkFunction:
    """A link function from the mean to the additive score, and its inverse."""

    of_mean: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


_IDENTITY_LINK = _LinkFunction(lambda mean: mean, lambda score: score)
# The epsilon keeps the log odds finite when all orders have the same outcome.
_LOGIT_LINK = _LinkFunction(
    lambda mean: F.log((mean + 1e-4) / (1 - mean + 1e-4)),
    lambda score: 1 / (1 + F.exp(-score)),
)


def cancellation_label() -> Column:
    """Return 1 for cancelled orders, 0 for delivered orders and null for open orders."""
    return F.when(F.col("status") == "cancelled", 1).when(
        F.col("status") == "delivered", 0
    )


def delivery_hours() -> Column:
    """Return hours from order to delivery, or null if delivery is missing or precedes the order."""
    placed_at = F.col("date")
    delivered_at = F.col("delivered_at")
    return F.when(delivered_at >= placed_at, hours_between(placed_at, delivered_at))


def train_cancellation_model(totals: DataFrame) -> Effects:
    """Fit log-odds effects on the orders in `totals` that have a `cancellation_label`."""
    return _fit_effects(totals, cancellation_label(), _LOGIT_LINK, shrinkage=12)


def train_delivery_model(totals: DataFrame) -> Effects:
    """Fit delivery time effects on the orders in `totals` that have `delivery_hours`.

    The target is log-transformed, so effects are multiplicative and a prediction is a typical time
    rather than a mean inflated by outliers.
    """
    return _fit_effects(
        totals, F.log1p(delivery_hours()), _IDENTITY_LINK, shrinkage=0.3
    )


def with_cancellation_risk(totals: DataFrame, model: Effects) -> DataFrame:
    """Add `risk`, the predicted probability of cancellation."""
    risk = _LOGIT_LINK.to_mean(F.col("score")).alias("risk")
    return _with_score(_with_features(totals), model).select(*totals.columns, risk)


def with_predicted_hours(totals: DataFrame, model: Effects) -> DataFrame:
    """Add `predicted_hours` from order to delivery."""
    predicted = F.greatest(F.expm1("score"), F.lit(0.0)).alias("predicted_hours")
    return _with_score(_with_features(totals), model).select(*totals.columns, predicted)


def save_model(store: TableStore, name: str, model: Effects) -> None:
    """Publish a model's tables in a single commit, as `<name>_<feature>`."""
    with store.commit() as commit:
        side_by_side(
            store.spark,
            lambda feature: commit.replace(f"{name}_{feature}", model[feature]),
            model,
        )


def load_model(snapshot: Snapshot, name: str) -> Effects:
    return {feature: snapshot.read(f"{name}_{feature}") for feature in _FITTING_ORDER}


def _with_features(totals: DataFrame) -> DataFrame:
    features = {
        "overall": F.lit(0),
        "channel": F.col("channel"),
        "size": sum(
            (F.col("items_count") >= bound).cast("int") for bound in SIZE_BUCKET_BOUNDS
        ),
        "seller": F.coalesce(F.col("seller_id").cast("string"), F.lit("none")),
    }
    return totals.withColumn("features", F.struct(*alias_columns(features)))


def _with_score(df: DataFrame, model: Effects) -> DataFrame:
    """Add `score`, the sum of the effects of each row's `features`."""
    df = df.withColumn("score", F.lit(0.0))
    for feature, effects in model.items():
        keyed = df.withColumn("value", F.col("features")[feature])
        score = F.col("score") + F.coalesce("effect", F.lit(0.0))
        joined = join_lookup(keyed, effects, "value", "left")
        df = joined.withColumn("score", score).select(df.columns)
    return df


def _fit_effects(
    totals: DataFrame, target: Column, link: _LinkFunction, shrinkage: float
) -> Effects:
    """Backfit `target`, regularizing each effect with `shrinkage` zero-effect pseudo-observations."""

    def fixed_point_sum(value: Column) -> Column:
        # Use fixed-point integers so the sum does not depend on row order.
        return F.sum(F.rint(value * _TARGET_SCALE).cast("long")) / _TARGET_SCALE

    # Pre-aggregate orders with identical features so the history is scanned only once.
    by_features = _with_features(totals.where(target.isNotNull())).groupBy("features")
    groups = materialize(
        by_features.agg(
            fixed_point_sum(target).alias("total"), F.count("*").alias("orders")
        )
    )
    n_orders = F.sum("orders")
    expected = (
        fixed_point_sum(link.to_mean(F.col("score")) * F.col("orders")) / n_orders
    )

    model = {}
    for feature in _FITTING_ORDER:
        prior_weight = 0 if feature == "overall" else shrinkage
        observed = (fixed_point_sum(F.col("total")) + prior_weight * expected) / (
            n_orders + prior_weight
        )
        effect = (link.of_mean(observed) - link.of_mean(expected)).alias("effect")
        partial_scores = _with_score(
            groups,
            {name: effects for name, effects in model.items() if name != feature},
        )
        by_value = partial_scores.groupBy(F.col("features")[feature].alias("value"))
        model[feature] = materialize(by_value.agg(effect))
    return model
