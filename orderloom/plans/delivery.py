"""Queries that inspect, validate, load and write CSV deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.amounts import cast_decimals_to_double
from orderloom.jobs.load import (
    LoadResult,
    load_delivery,
    loaded_records,
    store_tables,
    write_delivery,
)
from orderloom.model import ORDER_ITEMS, ORDERS, SELLERS, TABLES, Table
from orderloom.operators.export import with_seller, with_totals
from orderloom.operators.integrity import find_duplicate_keys
from orderloom.operators.records import (
    MISSING_VALUE,
    REPEATED_ID,
    audit_files,
    count_missing_values,
    cast_records,
)
from orderloom.plans.defaults import resolve_output_folder, open_output_store
from orderloom.plans.delivery_sql import (
    build_text_records_sql,
    build_validated_records_sql,
)
from orderloom.sources.folder import DataFolder
from orderloom.sources.store import Snapshot, TableStore


def _union_tables(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order records as strings, flagging those with too few or too many fields."""
    return DataFolder(spark, data_dir).csv_files(ORDERS).records(ORDERS).drop("line")


CSV_SCAN_SQL = f"SELECT * FROM {build_text_records_sql(ORDERS)}"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per required column of a delivery before loading it."""
    delivery = DataFolder(spark, data_dir).delivery()
    return _union_tables(
        {
            table.name: count_missing_values(delivery[table.name].records(table), table)
            for table in TABLES
        }
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS record_count,
           count(*) - count(typed.{column}) AS null_count,
           count(raw.{column}) - count(typed.{column}) AS unreadable_count
    FROM {build_text_records_sql(table)} raw
    JOIN {build_validated_records_sql(table)} typed USING (file_name, line_no)"""
    for table in TABLES
    for column in table.required
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in a delivery's seller and order files."""
    data = DataFolder(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        keys = cast_records(data.csv_files(table).records(table), table, [table.key])
        return find_duplicate_keys(keys, table.key)

    return _union_tables(
        {table.name: find_violations(table) for table in TABLES if table.key}
    )


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, id, count(*) AS cnt
    FROM {build_validated_records_sql(table)} GROUP BY id HAVING cnt > 1 OR id IS NULL"""
    for table in (SELLERS, ORDERS)
)


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file without loading it, to identify files that need resending."""
    delivery = DataFolder(spark, data_dir).delivery()

    def audit_table(table: Table) -> DataFrame:
        files = delivery[table.name]
        return audit_files(files.records(table), files.headers, table)

    return _union_tables({table.name: audit_table(table) for table in TABLES})


DELIVERY_FILE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, file_name, count(verdict) AS record_count,
           count(*) FILTER (verdict = 'accepted') AS accepted,
           count(*) FILTER (verdict = 'missing_value') AS missing_value,
           count(*) FILTER (verdict = 'repeated_id') AS repeated_id,
           count(*) FILTER (surplus_fields < 0) AS too_short,
           count(*) FILTER (surplus_fields > 0) AS too_long,
           min(line_no) FILTER (verdict <> 'accepted') AS first_rejected
    FROM {table.name}_csv LEFT JOIN {build_text_records_sql(table)} USING (file_name, line_no)
    LEFT JOIN {build_validated_records_sql(table)} USING (file_name, line_no) GROUP BY file_name"""
    for table in TABLES
)


def _load_and_read_records(store: TableStore, data_dir: str, table: Table) -> DataFrame:
    load_delivery(
        store, {table.name: DataFolder(store.spark, data_dir).csv_files(table)}
    )
    return cast_decimals_to_double(loaded_records(store, table))


def load_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load seller files, quarantine invalid records and return all records with their verdicts."""
    return _load_and_read_records(open_output_store(spark, output), data_dir, SELLERS)


LOAD_SELLERS_SQL = f"SELECT * FROM {build_validated_records_sql(SELLERS)}"


def load_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load order files, quarantine invalid records and return all records with their verdicts."""
    return _load_and_read_records(open_output_store(spark, output), data_dir, ORDERS)


LOAD_ORDERS_SQL = f"SELECT * FROM {build_validated_records_sql(ORDERS)}"


def load_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load item files, quarantine invalid records and return all records with their verdicts."""
    return _load_and_read_records(
        open_output_store(spark, output), data_dir, ORDER_ITEMS
    )


LOAD_ORDER_ITEMS_SQL = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue, cost::DOUBLE AS cost)
FROM {build_validated_records_sql(ORDER_ITEMS)}"""


def refresh_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload a stored copy of the tables in strict mode, then again without the rejected records.

    A strict load is atomic: it replaces all three tables or none. Return each attempt's outcome.
    """
    data = DataFolder(spark, data_dir)
    store = open_output_store(spark, output)
    store_tables(store, data.tables)
    delivery = data.delivery()
    first_log = _build_attempt_log(
        1, load_delivery(store, delivery, strict=True), store
    )
    accepted = {
        table.name: delivery[table.name].without(store.read(table.quarantine))
        for table in TABLES
    }
    return first_log.unionByName(
        _build_attempt_log(2, load_delivery(store, accepted, strict=True), store)
    )


def _build_attempt_log(
    attempt: int, result: LoadResult, snapshot: Snapshot
) -> DataFrame:
    logs_by_table = {
        name: snapshot.read(name).agg(
            F.lit(counts.total()).cast("long").alias("offered"),
            *(
                F.lit(counts[verdict]).cast("long").alias(verdict)
                for verdict in (MISSING_VALUE, REPEATED_ID)
            ),
            F.lit(result.replaced).alias("replaced"),
            F.count("*").alias("rows_after"),
        )
        for name, counts in result.verdicts.items()
    }
    return _union_tables(logs_by_table).select(F.lit(attempt).alias("attempt"), "*")


REFRESH_TABLES_SQL = f"""
WITH records AS (
    SELECT 'sellers' AS table_name, verdict FROM {build_validated_records_sql(SELLERS)}
    UNION ALL SELECT 'orders', verdict FROM {build_validated_records_sql(ORDERS)}
    UNION ALL SELECT 'order_items', verdict FROM {build_validated_records_sql(ORDER_ITEMS)}),
loaded(table_name, old_rows) AS (
    SELECT 'sellers', count(*) FROM sellers
    UNION ALL SELECT 'orders', count(*) FROM order_versions
    UNION ALL SELECT 'order_items', count(*) FROM order_items),
counts AS (
    SELECT table_name, old_rows, count(verdict) AS offered,
           count(*) FILTER (verdict = 'missing_value') AS missing_value,
           count(*) FILTER (verdict = 'repeated_id') AS repeated_id,
           count(*) FILTER (verdict = 'accepted') AS accepted
    FROM loaded LEFT JOIN records USING (table_name) GROUP BY ALL)
SELECT 1 AS attempt, table_name, offered, missing_value, repeated_id,
       bool_and(offered = accepted) OVER () AS replaced,
       if(replaced, offered, old_rows) AS rows_after
FROM counts
UNION ALL SELECT 2, table_name, accepted, 0, 0, true, accepted FROM counts"""


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the loaded tables as CSV and read back the versions with item counts and sellers."""
    tables = DataFolder(spark, data_dir).tables
    sellers, versions, items = write_delivery(
        resolve_output_folder(spark, output), tables
    )
    totals = with_totals(versions.withColumn("order_id", F.col("id")), items)
    return with_seller(totals, sellers).select(*ORDERS.columns, "items_count", "seller")


CSV_SINK_SQL = """
SELECT v.id, nullif(external_id, '') AS external_id, date_trunc('second', date) AS date,
       nullif(channel, '') AS channel, seller_id, nullif(status, '') AS status,
       date_trunc('second', updated_at) AS updated_at,
       date_trunc('second', delivered_at) AS delivered_at,
       (SELECT count(*) FROM order_items WHERE order_id = v.id) AS items_count,
       nullif(name, '') AS seller
FROM order_versions v LEFT JOIN sellers ON sellers.id = seller_id"""
