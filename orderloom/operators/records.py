"""Cast and validate delivered records. `raw_df` is the output of `CsvFiles.records`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    prevent_inlining,
    alias_columns,
    null_column_names,
)
from orderloom.functions.fields import cast_to_declared_type
from orderloom.model import INTEGER, Table
from orderloom.operators.integrity import find_duplicate_keys
from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import prepare_lookup, fits_one_task, join_lookup

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
REPEATED_ID = "repeated_id"


def _with_typed_struct(
    raw_df: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    cast_exprs = {
        name: cast_to_declared_type(name, table.schema[name].dataType)
        for name in columns
    }
    return raw_df.withColumn(
        "typed", prevent_inlining(F.struct(*alias_columns(cast_exprs)))
    )


def cast_records(
    raw_df: DataFrame, table: Table, columns: list[str] | None = None
) -> DataFrame:
    """Return the records with `columns` (all by default) cast to the types in the table schema."""
    typed_df = _with_typed_struct(raw_df, table, columns or table.columns)
    return typed_df.select("file_name", "line_no", "line", "typed.*", "surplus_fields")


def validate_records(
    raw_df: DataFrame, table: Table, columns: list[str] | None = None
) -> DataFrame:
    """Apply `cast_records` and add `missing_columns` and `verdict`.

    `columns` must include the required columns. A record without a required value is marked
    `missing_value`. Of the remaining records that share a key, the first by file name and line
    number is `accepted` and the rest are `repeated_id`.
    """
    records = cast_records(raw_df, table, columns)
    records = records.withColumn("missing_columns", null_column_names(table.required))
    verdict = F.when(F.isnotnull("missing_columns"), MISSING_VALUE)
    duplicate_candidates = (
        _find_duplicate_candidates(raw_df, table.key) if table.key else None
    )
    if duplicate_candidates is None:
        return records.withColumn("verdict", verdict.otherwise(ACCEPTED))

    # Shuffle only keys and positions. Partial aggregation reduces even a hot key to one row per task.
    position = F.struct("file_name", "line_no")
    duplicate_keys = prepare_lookup(
        cast_records(duplicate_candidates, table, table.required)
        .dropna(subset=table.required)
        .groupBy(table.key)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    verdict = verdict.when(position != F.col("first_place"), REPEATED_ID).otherwise(
        ACCEPTED
    )
    keys = cast_records(raw_df, table, [table.key])
    joined_df = join_lookup(records, duplicate_keys, table.key, "left", keys)
    return joined_df.select(*records.columns, verdict.alias("verdict"))


def _find_duplicate_candidates(raw_df: DataFrame, key: str) -> DataFrame | None:
    """Return a superset of the records with duplicate keys, or None if duplicates are ruled out.

    Checking only the key field avoids casting every column of a large delivery twice.
    """
    if fits_one_task(raw_df):
        return raw_df
    keyed_df = raw_df.withColumn(
        "key", prevent_inlining(cast_to_declared_type(key, INTEGER))
    )
    duplicates = materialize(
        find_duplicate_keys(keyed_df, "key").select("key").dropna()
    )
    return (
        None
        if duplicates.isEmpty()
        else join_lookup(keyed_df, duplicates, "key", "left_semi")
    )


def audit_files(raw_df: DataFrame, headers: DataFrame, table: Table) -> DataFrame:
    """Count each file's records by verdict, and those with fewer or more fields than its header."""
    records = validate_records(raw_df, table, table.required)
    verdicts = (ACCEPTED, MISSING_VALUE, REPEATED_ID)
    return (
        records.unionByName(headers.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("verdict").alias("record_count"),
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in verdicts
            ),
            F.count_if(F.col("surplus_fields") < 0).alias("too_short"),
            F.count_if(F.col("surplus_fields") > 0).alias("too_long"),
            F.min(F.when(F.col("verdict") != ACCEPTED, F.col("line_no"))).alias(
                "first_rejected"
            ),
        )
    )


def count_missing_values(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count the nulls in each required column after casting, and how many are parse failures."""
    counts = []
    for name in table.required:
        is_missing = F.col("typed")[name].isNull()
        counts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("record_count"),
                F.count_if(is_missing).alias("null_count"),
                F.count_if(is_missing & F.col(name).isNotNull()).alias(
                    "unreadable_count"
                ),
            )
        )
    counts_df = _with_typed_struct(raw_df, table, table.required).agg(
        F.array(*counts).alias("counts")
    )
    return counts_df.select(F.inline("counts"))
