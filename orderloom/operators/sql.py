"""Run SQL queries against the order tables, with the period passed as bound parameters."""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame

from orderloom.model import TABLES, OrderTables, Period
from orderloom.scaling.skew import find_hot_keys

# The order export in Spark SQL, provided as a starting point for custom queries.
EXPORT_STATEMENT = (
    files(__package__).joinpath("order_export.sql").read_text(encoding="utf-8")
)


def run_sql(
    tables: OrderTables,
    sql: str,
    period: Period,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query against `sellers`, `orders` and `order_items`.

    `:days` and `:as_of` (an ISO string) are bound from `period`, and other parameter markers from
    `parameters`. `:hot_orders` lists the ids of orders with too many lines for one task. The table
    names are CTEs scoped to this query, so existing session views are unaffected.
    """
    views = {table.name: df for table, df in zip(TABLES, tables, strict=True)}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    bindings = {
        "days": period.days,
        "as_of": period.as_of.isoformat(),
        **(parameters or {}),
    }
    if ":hot_orders" in sql and "hot_orders" not in bindings:
        bindings["hot_orders"] = find_hot_keys(tables.items, "order_id")
    return tables.versions.sparkSession.sql(
        f"WITH {ctes} (\n{query}\n)", bindings, **views
    )
