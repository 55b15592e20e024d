"""Default period, seed and output folder for named queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from orderloom.model import Period
from orderloom.scaling.scratch import create_scratch_folder
from orderloom.sources.store import TableStore

# A fixed period and seed keep the named queries reproducible.
DEFAULT_PERIOD = Period(days=90, as_of=datetime(2025, 7, 1))
DEFAULT_SEED = "demo"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a scratch folder that lasts until the application exits."""
    return str(output) if output else create_scratch_folder(spark)


def open_output_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, output))
