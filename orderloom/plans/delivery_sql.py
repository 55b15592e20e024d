"""DuckDB subqueries that parse, cast and validate records from a table of raw CSV lines."""

from orderloom.model import MONEY, TEXT, TIMESTAMP, INTEGER, Table

_FIELDS_SQL = """[
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""

# Cast expression for each type. `@` is a placeholder for the string column.
_CAST_SQL_BY_TYPE = {
    TEXT: "@",
    INTEGER: r"try_cast(regexp_extract(@, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT)",
    MONEY: r"""
        try_cast(regexp_extract(@, '^ *([+-]?(\d{1,16}(\.\d*)?|\.\d+)) *$', 1)
                 AS DECIMAL(18, 2))""",
    TIMESTAMP: r"""
        CASE WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?'
                                       || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *')
        THEN try_cast(regexp_extract(@, '\d{4}-\d\d-\d\d(.\d\d:\d\d(:\d\d)?)?') AS TIMESTAMP)
             - to_minutes(coalesce(
                   try_cast(regexp_extract(@, '([+-])\d\d:\d\d *$', 1) || '1' AS INT)
                   * (try_cast(regexp_extract(@, '[+-](\d\d):\d\d *$', 1) AS INT) * 60
                      + try_cast(regexp_extract(@, '[+-]\d\d:(\d\d) *$', 1) AS INT)), 0))
        END""",
}


def build_text_records_sql(table: Table) -> str:
    """Build a subquery of the records of `table` as string columns, mapped by header name."""
    fields = ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in table.columns
    )
    return f"""(
        SELECT file_name, line_no, {fields}, (len(fields) - len(names))::INT AS surplus_fields
        FROM (SELECT *, {_FIELDS_SQL} AS fields FROM {table.name}_csv WHERE line_no > 1 AND line <> '')
        LEFT JOIN (SELECT file_name, {_FIELDS_SQL} AS names FROM {table.name}_csv WHERE line_no = 1)
        USING (file_name))"""


def build_validated_records_sql(table: Table) -> str:
    """Build a subquery that casts the records of `table` to its schema and adds a verdict."""
    cast_exprs = ", ".join(
        f"{_CAST_SQL_BY_TYPE[column.dataType].replace('@', column.name)} AS {column.name}"
        for column in table.schema
    )
    is_missing = " OR ".join(f"{name} IS NULL" for name in table.required)
    is_duplicate = "false"
    if table.key:
        partition_clause = f"PARTITION BY {table.key}, {is_missing}"
        is_duplicate = (
            f"row_number() OVER ({partition_clause} ORDER BY file_name, line_no) > 1"
        )
    return f"""(
        SELECT *, CASE WHEN {is_missing} THEN 'missing_value' WHEN {is_duplicate} THEN 'repeated_id'
                       ELSE 'accepted' END AS verdict
        FROM (SELECT file_name, line_no, {cast_exprs} FROM {build_text_records_sql(table)}))"""


def build_accepted_rows_sql(table: Table) -> str:
    """Build a subquery of the accepted rows that a load writes to `table`."""
    columns = ", ".join(table.columns)
    return f"(SELECT {columns} FROM {build_validated_records_sql(table)} WHERE verdict = 'accepted')"
