"""Segment sellers with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import ratio
from orderloom.scaling.scratch import materialize

FEATURES = ("cancel_rate", "items_per_order", "loss_rate")
MIN_ORDERS = 10
_SELLERS_PER_TASK = 200_000
_MAX_FIT_ATTEMPTS = 25


def build_seller_features(scorecard: DataFrame) -> DataFrame:
    """Compute `FEATURES` for sellers with at least `MIN_ORDERS` orders and at least one line item."""
    is_active = (F.col("orders_count") >= MIN_ORDERS) & (F.col("items_count") > 0)
    return scorecard.where(is_active).select(
        "seller_id",
        ratio("cancelled_count", "orders_count").alias("cancel_rate"),
        ratio("items_count", "orders_count").alias("items_per_order"),
        ratio("margin_lt_0", "items_count").alias("loss_rate"),
    )


def segment_sellers(features: DataFrame, n_segments: int = 4) -> DataFrame:
    """Cluster the standardized features and add `segment`, numbered in order of lowest seller id.

    There are fewer than `n_segments` segments only if there are fewer distinct feature vectors.
    """
    features = materialize(features)
    n_sellers = features.count()
    if n_sellers == 0:
        return features.withColumn("segment", F.lit(1))
    points = _standardize_features(features)
    # Fixed partitioning and row order make the seeded initialization and the result reproducible.
    distinct_points = (
        points.groupBy("point")
        .count()
        .repartition(1 + n_sellers // _SELLERS_PER_TASK, "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
        .persist()
    )
    try:
        model = _fit_kmeans(distinct_points, n_segments)
    finally:
        distinct_points.unpersist()

    predictions = model.transform(
        points.withColumn("features", array_to_vector("point"))
    )
    min_ids = predictions.groupBy("prediction").agg(F.min("seller_id").alias("lowest"))
    sorted_clusters = min_ids.agg(
        F.sort_array(F.collect_list(F.struct("lowest", "prediction")))
    ).scalar()
    segment = F.array_position(sorted_clusters["prediction"], F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*features.columns, segment.alias("segment"))


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add `point`, an array of feature z-scores. Constant features become 0."""
    # Round away floating-point error that depends on summation order.
    moments = features.agg(
        *(
            F.array(F.round(F.avg(name), 10), F.round(F.stddev_pop(name), 10))
            for name in FEATURES
        )
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    return features.withColumn("point", F.array(*scaled))


def _fit_kmeans(distinct_points: DataFrame, n_segments: int) -> KMeansModel:
    """Run k-means to convergence, retrying with random initialization if any cluster is empty."""
    expected_clusters = min(n_segments, distinct_points.count())
    for attempt in range(_MAX_FIT_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        kmeans = KMeans(
            k=n_segments, initMode=init_mode, seed=attempt, tol=0.0, maxIter=300
        )
        model = kmeans.setWeightCol("count").fit(distinct_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"found no {expected_clusters} non-empty segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
