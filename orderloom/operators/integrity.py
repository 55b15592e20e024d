"""Data quality checks on raw tables: uniqueness, referential integrity, lifecycle and profiling."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.columns import matching_labels
from orderloom.model import CHANNELS, STATUSES, TEXT, OrderTables
from orderloom.scaling.skew import prepare_lookup, join_lookup


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null values of `key`, with their row counts in `cnt`."""
    counts = df.groupBy(key).agg(F.count("*").alias("cnt"))
    return counts.where((F.col("cnt") > 1) | F.col(key).isNull())


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return rows of `children` whose non-null `foreign_key` matches no `id` in `parents`.

    Only distinct IDs are shuffled to find the unmatched ones, which are usually few.
    """
    referenced_ids = children.select(foreign_key).dropna().distinct()
    unmatched_ids = referenced_ids.join(
        parents.select(F.col("id").alias(foreign_key)), foreign_key, "left_anti"
    )
    return join_lookup(
        children, prepare_lookup(unmatched_ids), foreign_key, "left_semi"
    )


def find_foreign_key_violations(tables: OrderTables) -> DataFrame:
    """Find versions that reference a missing seller and lines that reference a missing order."""
    orphan_versions = find_orphans(tables.versions, "seller_id", tables.sellers).select(
        F.lit("orders").alias("table_name"),
        F.col("id").alias("order_id"),
        F.col("seller_id").alias("missing_id"),
    )
    orphan_lines = find_orphans(tables.items, "order_id", tables.versions).select(
        F.lit("order_items").alias("table_name"),
        "order_id",
        F.col("order_id").alias("missing_id"),
        "sku",
    )
    return orphan_versions.unionByName(orphan_lines, allowMissingColumns=True)


def find_lifecycle_violations(versions: DataFrame) -> DataFrame:
    """Return one row per version and `fault` that would distort deduplication or funnel metrics."""
    has_delivered_status = F.col("status") == "delivered"
    has_delivery_time = F.col("delivered_at").isNotNull()
    violations = {
        "unknown_status": ~F.col("status").isin(*STATUSES),
        "unknown_channel": ~F.col("channel").isin(*CHANNELS),
        "delivered_without_time": has_delivered_status & ~has_delivery_time,
        "time_without_delivered": has_delivery_time & ~has_delivered_status,
        "delivered_before_date": F.col("delivered_at") < F.col("date"),
        "updated_before_date": F.col("updated_at") < F.col("date"),
    }
    return versions.select(
        "id", "external_id", F.explode(matching_labels(violations)).alias("fault")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, empty-string, distinct and most-frequent-value counts per column."""
    profiles = []
    for table_name, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.schema:
            columns_by_type[field.dataType].append(field.name)
        profiles += [
            _profile_columns(df.select(columns)).select(
                F.lit(table_name).alias("table_name"), "*"
            )
            for columns in columns_by_type.values()
        ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile columns of the same type, which can share a shuffle without being cast to string."""
    value = F.col("value")
    grouped_values = df.unpivot([], df.columns, "column_name", "value").groupBy(
        "column_name", value
    )
    column_names = F.explode(F.lit(df.columns)).alias("column_name")
    is_empty = value == "" if df.schema[0].dataType == TEXT else F.lit(False)
    return (
        grouped_values.count()
        .unionByName(
            df.sparkSession.range(1).select(column_names), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", value.isNull()).alias("null_count"),
            total("count", is_empty).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), F.col("count")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )
