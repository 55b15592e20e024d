"""Locate and read the order tables, feeds and CSV deliveries in an input folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.model import (
    ITEM_FEED,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    TABLES,
    OrderTables,
    Table,
)
from orderloom.session import side_by_side, with_default_settings
from orderloom.sources.csv_files import (
    LINE_SCHEMA,
    TEXT_OPTIONS,
    CsvFiles,
    with_block_metadata,
)
from orderloom.sources.store import TableStore

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 512 << 20


class DataFolder:
    """An input folder whose datasets are loaded lazily with their declared schemas.

    * Loaded tables: a `TableStore`, or `sellers.parquet`, `order_versions.parquet` and
      `order_items.parquet`.
    * Feeds: `order_feed.parquet` and `item_feed.parquet`.
    * The CSV delivery of a table such as `orders`: a table of lines `orders_csv.parquet`, a folder
      `orders/` or files `orders*.csv`, whichever is found first.

    Each `.parquet` path may be a file or a folder of files. The library's default skew join
    settings are applied to the session unless they are already configured.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = with_default_settings(spark)
        self.path = str(path).rstrip("/")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._table(SELLERS)

    @cached_property
    def versions(self) -> DataFrame:
        return self._table(ORDERS, "order_versions")

    @cached_property
    def items(self) -> DataFrame:
        return self._table(ORDER_ITEMS)

    @cached_property
    def order_feed(self) -> DataFrame:
        return self._table(ORDER_FEED)

    @cached_property
    def item_feed(self) -> DataFrame:
        return self._table(ITEM_FEED)

    @property
    def tables(self) -> OrderTables:
        return OrderTables(self.sellers, self.versions, self.items)

    def csv_files(self, table: Table) -> CsvFiles:
        """Read the CSV files delivered for one table."""
        if files.exists(self.spark, lines_path := self._lines_path(table)):
            return CsvFiles.from_lines(
                self.spark.read.schema(LINE_SCHEMA).parquet(lines_path)
            )
        return CsvFiles.read(self.spark, self._csv_path(table))

    def delivery(self) -> dict[str, CsvFiles]:
        """Read the CSV files delivered for all three tables, keyed by table name."""
        sources = side_by_side(self.spark, self.csv_files, TABLES)
        return {
            table.name: source for table, source in zip(TABLES, sources, strict=True)
        }

    def feed_stream(self, feed: Table) -> DataFrame:
        """Read a feed's messages as a streaming DataFrame."""
        return self._stream(f"{self.path}/{feed.name}.parquet", "parquet", feed.schema)

    def csv_stream(self, table: Table) -> DataFrame:
        """Stream a table's CSV files as numbered lines if available, otherwise as text blocks."""
        if files.exists(self.spark, lines_path := self._lines_path(table)):
            # One CSV file's lines may span several Parquet files, so do not limit the batch size.
            return self._stream(lines_path, "parquet", LINE_SCHEMA, batched=False)
        return with_block_metadata(
            self._stream(self._csv_path(table), "text", "value string")
        )

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.path)

    def _table(self, table: Table, file_stem: str | None = None) -> DataFrame:
        if table.name in self._store:
            return self._store.read(table.name).select(table.columns)
        path = f"{self.path}/{file_stem or table.name}.parquet"
        return self.spark.read.schema(table.schema).parquet(path)

    def _lines_path(self, table: Table) -> str:
        return f"{self.path}/{table.name}_csv.parquet"

    def _csv_path(self, table: Table) -> str:
        folder = f"{self.path}/{table.name}"
        return folder if files.is_directory(self.spark, folder) else f"{folder}*.csv"

    def _stream(
        self,
        path: str,
        file_format: str,
        schema: StructType | str,
        batched: bool = True,
    ) -> DataFrame:
        if files.exists(self.spark, path) and not files.is_directory(self.spark, path):
            # The file source requires a directory or glob, so build a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.format(file_format).schema(schema)
        if file_format == "text":
            reader = reader.options(**TEXT_OPTIONS)
        if batched:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.load(path)
