"""Intermediate results stored in the shared checkpoint folder, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.files import TemporaryDirectory
from orderloom.session import is_local

_scope: ContextVar[list[TemporaryDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else Spark's warehouse if all can reach it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its `scratch_scope` (if any) or the application ends."""
    temp_dir = TemporaryDirectory(spark, get_shared_folder(spark))
    if (temp_dirs := _scope.get()) is not None:
        temp_dirs.append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch folders created in this context and delete them on exit."""
    temp_dirs: list[TemporaryDirectory] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back with `reader` (default: the session of `df`).

    This truncates lineage and gives Spark accurate size statistics. In a join, the result is then
    broadcast only if it is small. Otherwise it gets a new shuffle, which lets adaptive query
    execution (AQE) split skewed partitions.
    """
    spark = reader or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_shuffles(df: DataFrame) -> DataFrame:
    """Run the shuffles of `df` eagerly so all consumers reuse their output, preserving row order.

    No data is copied. Output lost with an executor is recomputed with the same range boundaries.
    """
    spark, jdf = df.sparkSession, df._jdf
    rdd = jdf.queryExecution().toRdd()
    schema = jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )
