"""Read and write tables as Parquet or as CSV that round-trips losslessly."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.session import side_by_side

_CSV_PART = re.compile(r"part-(\d{6})\.csv")

# UTF-8 with a header, doubled quotes, preserved whitespace and second-precision ISO timestamps.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": "2000000"},
}
# `charToEscapeQuoteEscaping` defaults to NUL, which would make the reader drop NUL characters.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "charToEscapeQuoteEscaping": '"',
        "mode": "FAILFAST",
    },
}


def write_folder(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write `df` to the new folder `path`. In CSV, nulls and empty strings become empty fields."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read folders written by `write_folder`. Return an empty DataFrame if `paths` is empty."""
    if not paths:
        return (
            spark.range(1)
            .limit(0)
            .select(
                [
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        )
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(list(paths))


def replace_csv_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to `<folder>/<name>/part-NNNNNN.csv` files and read it back.

    All tables are staged before any existing file changes, and sort order is preserved by part
    number. Part files from a previous run are overwritten, and surplus ones become header-only.
    Nothing else in the folder is modified, so a wrong path cannot delete unrelated data.
    """
    staging_dir = files.TemporaryDirectory(spark, folder)
    paths = {name: f"{staging_dir.path}/{name}" for name in tables}
    try:
        side_by_side(
            spark, lambda name: write_folder(tables[name], paths[name], "csv"), tables
        )
        for name, df in tables.items():
            _publish_part_files(spark, paths[name], f"{folder}/{name}", df.columns)
    finally:
        staging_dir.remove()
    return {
        name: read_folders(spark, [f"{folder}/{name}/*.csv"], df.schema, "csv")
        for name, df in tables.items()
    }


def _publish_part_files(
    spark: SparkSession, source: str, target: str, columns: list[str]
) -> None:
    parts = dict(
        enumerate(
            f for f in files.list_directory(spark, source) if f.startswith("part-")
        )
    )
    existing = {
        int(m[1])
        for m in map(_CSV_PART.fullmatch, files.list_directory(spark, target))
        if m
    }
    for number in existing - parts.keys():
        parts[number] = f"header-{number}"
        files.write_text(spark, ",".join(columns) + "\n", f"{source}/{parts[number]}")
    for number, name in parts.items():
        files.replace_file_atomically(
            spark, f"{source}/{name}", f"{target}/part-{number:06d}.csv"
        )
