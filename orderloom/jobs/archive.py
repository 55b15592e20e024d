"""Move closed orders from the live tables to monthly order and item archive tables."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.merge import CURRENT_ORDERS, rebuild_current_orders
from orderloom.model import ORDER_ITEMS, ORDERS, Period, Table
from orderloom.operators.versions import in_period, get_winning_versions
from orderloom.scaling.scratch import materialize, scratch_scope
from orderloom.scaling.skew import prepare_lookup, join_lookup
from orderloom.session import side_by_side
from orderloom.sources.store import Commit, Snapshot, TableStore

_ARCHIVE_TABLE_PATTERN = re.compile(rf"{ORDERS.name}_(\d{{4}})_(\d\d)")


def get_table_name(table: Table, month: date | None) -> str:
    """Return the archive table name for `month` (e.g. `orders_2025_01`), or the live one if None."""
    return f"{table.name}_{month.year:04d}_{month.month:02d}" if month else table.name


def list_archived_months(snapshot: Snapshot) -> list[date]:
    """Return the first day of each month that has an archive table."""
    matches = filter(None, map(_ARCHIVE_TABLE_PATTERN.fullmatch, snapshot.names))
    return [date(int(match[1]), int(match[2]), 1) for match in matches]


def archive_closed_orders(store: TableStore, period: Period) -> list[date]:
    """Archive delivered or cancelled orders with no version in `period` and return their months.

    All versions of an order and their lines are archived under the month of the winning version's
    date, so the period's export is unchanged. The move is one atomic commit and is idempotent.
    Merges only read the live tables, so a later message for an archived order creates it again.
    """
    versions = store.read(ORDERS.name)
    items = store.read(ORDER_ITEMS.name)
    with scratch_scope():
        closed_keys = materialize(_find_closed_keys(versions, period))
        months = sorted(
            month for (month,) in closed_keys.select("month").distinct().collect()
        )
        if not months:
            return months
        versions = join_lookup(versions, closed_keys, "external_id", "left")
        to_archive = versions.dropna(subset="month").select(
            F.col("id").alias("order_id"), "month"
        )
        items = join_lookup(items, prepare_lookup(to_archive), "order_id", "left")
        with store.commit() as commit:
            table_dfs = (ORDERS, versions), (ORDER_ITEMS, items)
            side_by_side(
                store.spark,
                lambda pair: _move_rows_to_archive(commit, *pair, months),
                table_dfs,
            )
            if CURRENT_ORDERS in commit:
                rebuild_current_orders(commit)
    return months


def _find_closed_keys(versions: DataFrame, period: Period) -> DataFrame:
    """Return the key and archive month of each closed order with no version in `period`.

    The winning version of such an order must be outside the period, so only those are ranked.
    """
    is_closed = F.isnotnull("delivered_at") | (F.col("status") == "cancelled")
    recent_keys = versions.where(in_period(period)).select("external_id").distinct()
    return (
        get_winning_versions(versions.where(~in_period(period)))
        .where(is_closed)
        .join(recent_keys, "external_id", "left_anti")
        .select("external_id", F.trunc(F.to_date("date"), "month").alias("month"))
    )


def _move_rows_to_archive(
    commit: Commit, table: Table, df: DataFrame, months: list[date]
) -> None:
    """Rewrite the live table and append rows with a `month` to their archives in a single pass."""
    columns = commit.read(table.name).columns
    target_table = F.concat_ws(
        "_", F.lit(table.name), F.date_format("month", "yyyy_MM")
    )
    commit.drop(table.name)
    commit.route(
        df,
        target_table,
        {get_table_name(table, month): columns for month in (None, *months)},
    )
