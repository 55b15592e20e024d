"""Shared DataFrame helpers for the corpus operators: packing, ordering and sampling rows."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.columns import alias_columns
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import broadcast_if_small

# Split each group into 2 ** LANE_BITS hash buckets so that large groups do not cause task skew.
LANE_BITS = 12

# Sampling rates are chosen in increments of about 1%.
_STEPS_PER_HALVING = 64

# Each label adds at least one row to a sample, so bounding the sample requires a label limit.
MAX_LABELS = 4096


def create_small_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, then add `columns`."""
    return df.select(F.struct("*").alias("row"), *alias_columns(columns))


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct from `pack_rows` and append `extra_cols`, replacing same-named columns."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)


def with_offsets(
    df: DataFrame, group_col: str, summary_df: DataFrame | None = None
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `weight` within each group, ordered by `draw`.

    `draw` must be a 64-bit hash and `group_col` must be non-null. The leading hash bits split each
    group into even buckets (`lane`), each summed separately and offset by the preceding buckets.
    If given, `summary_df` supplies the bucket totals: it is a cheaper DataFrame with the same
    groups, hashes and weights.
    """
    bucket = F.shiftright("draw", 64 - LANE_BITS)
    grouped = (df if summary_df is None else summary_df).groupBy(
        group_col, bucket.alias("lane")
    )
    bucket_offset = _preceding_weight_sum(Window.partitionBy(group_col).orderBy("lane"))
    bucket_offsets_df = grouped.agg(F.sum("weight").alias("weight")).select(
        group_col, "lane", bucket_offset.alias("offset")
    )
    offset_in_bucket = _preceding_weight_sum(
        Window.partitionBy(group_col, "lane").orderBy("draw")
    )
    return (
        df.withColumn("lane", bucket)
        .join(broadcast_if_small(materialize(bucket_offsets_df)), [group_col, "lane"])
        .withColumn("offset", F.col("offset") + offset_in_bucket)
        .drop("lane")
    )


def _preceding_weight_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(cumulative_window) - F.col("weight")


def sample_by_label(df: DataFrame, size: Column, budget: int) -> DataFrame:
    """Return a deterministic sample, stratified by `label`, whose `size` sums to about `budget`.

    The budget is split equally across labels. Each label's rows are added in hash order, in small
    increments, until its budget is met or its rows run out. Rows with a null `label` are excluded.
    Raises ValueError if there are more than `MAX_LABELS` labels.
    """
    uniform_hash = (F.shiftrightunsigned(F.xxhash64(*df.columns), 11) + 1) / 2.0**53
    bucketed_df = df.where(F.col("label").isNotNull()).withColumn(
        "step", F.floor(F.log2(uniform_hash) * _STEPS_PER_HALVING)
    )
    bucket_sizes_df = bucketed_df.groupBy("label", "step").agg(
        F.sum(size).alias("size")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy("step"))
    bucket_sizes_df = materialize(bucket_sizes_df.withColumn("so_far", cumulative_size))
    num_labels = bucket_sizes_df.select("label").distinct().count()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{num_labels} labels are too many to learn from a bounded sample"
        )
    label_budget = budget / max(1, num_labels)
    selected_buckets_df = bucket_sizes_df.where(
        F.col("so_far") - F.col("size") < label_budget
    )
    cutoffs_df = selected_buckets_df.groupBy("label").agg(F.max("step").alias("cut"))
    sample_df = bucketed_df.join(broadcast_if_small(cutoffs_df), "label").where(
        "step <= cut"
    )
    return sample_df.select(*df.columns)
