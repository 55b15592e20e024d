"""Queries that generate deterministic test data, sized to match the loaded order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.functions.draws import seeded_uniform
from orderloom.model import Period
from orderloom.operators.synthetic import (
    DEFAULT_DEFECTS,
    DefectRates,
    generate_items,
    generate_versions,
)
from orderloom.plans.defaults import DEFAULT_PERIOD, DEFAULT_SEED
from orderloom.sources.folder import DataFolder


def seeded_draws(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Generate three deterministic uniform samples per version, independent of partitioning."""
    tags = ("date", "channel", "status")
    draws = [seeded_uniform(seed, tag, F.col("id")).alias(f"u_{tag}") for tag in tags]
    return DataFolder(spark, data_dir).versions.select("id", *draws)


SEEDED_DRAWS_SQL = """
SELECT id, ('0x' || sha256('demo:date:' || id)[:13])::BIGINT / 2 ** 52 AS u_date,
       ('0x' || sha256('demo:channel:' || id)[:13])::BIGINT / 2 ** 52 AS u_channel,
       ('0x' || sha256('demo:status:' || id)[:13])::BIGINT / 2 ** 52 AS u_status
FROM order_versions"""


def synth_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Generate as many order versions as the loaded table has, with duplicate keys and orphans."""
    return generate_versions(
        spark, seed, DataFolder(spark, data_dir).versions.count(), period
    )


def synth_order_items(
    spark: SparkSession,
    data_dir: str,
    seed: str = DEFAULT_SEED,
    defects: DefectRates = DEFAULT_DEFECTS,
) -> DataFrame:
    """Generate priced lines for each loaded version, with invalid quantities and pricing errors."""
    return cast_decimals_to_double(
        generate_items(DataFolder(spark, data_dir).versions, seed, defects)
    )
