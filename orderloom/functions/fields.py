"""CSV field parsing and type casting. Malformed values become null instead of raising an error.

The rules are Spark SQL templates, so inputs are passed as SQL expressions, such as column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderloom.model import MONEY, TEXT, TIMESTAMP, INTEGER

# Content of a quoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

_PATTERNS = {
    # A comma and the following field. A quote is only special at the start of a field.
    "field": rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)',
    # An unterminated field, or each quoted segment with a lookahead for an escaped (doubled) quote.
    "quoting": rf'\A"{_QUOTED_CONTENT_PATTERN}\z|\G"([^"]*+)"(?=("?))',
    "unclosed": rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z',
    "whole": r"\A[+-]?\d+(?:\.0*)?\z",
    "amount": r"\A[+-]?(?:\d{1,16}(?:\.\d*)?|\.\d+)\z",
    "time": (
        r"\A\d{4}-\d\d-\d\d"
        r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
    ),
}

_SPLIT_SQL = """
    CASE WHEN contains({text}, '"') THEN regexp_extract_all(',' || {text}, r'{field}', 1)
         ELSE split({text}, ',') END"""

_UNQUOTE_SQL = """
    CASE WHEN {text} IN ('', '""') THEN NULL
         WHEN startswith({text}, '"') THEN nullif(regexp_replace({text}, r'{quoting}', '$1$2'), '')
         ELSE {text} END"""

_CAST_SQL_BY_TYPE = {
    TEXT: "{text}",
    INTEGER: """
        CASE WHEN {bare} RLIKE r'{whole}'
             THEN try_cast(substring_index({bare}, '.', 1) AS BIGINT) END""",
    MONEY: "CASE WHEN {bare} RLIKE r'{amount}' THEN try_cast({bare} AS DECIMAL(18, 2)) END",
    # Parse the local time at minute or second precision, then subtract the UTC offset, if any.
    TIMESTAMP: """
        CASE WHEN {bare} RLIKE r'{time}' THEN
            try_cast(substr({bare}, 1, if(substr({bare}, 17, 1) = ':', 19, 16)) AS TIMESTAMP_NTZ)
            - CASE WHEN substr({bare}, -6, 1) IN ('+', '-') AND substr({bare}, -3, 1) = ':'
                   THEN try_cast(substr({bare}, -6) AS INTERVAL HOUR TO MINUTE)
                   ELSE INTERVAL '0:00' HOUR TO MINUTE END
        END""",
}


def _render_sql(template: str, expr: str) -> str:
    return template.format(text=expr, bare=f"trim({expr})", **_PATTERNS)


def split_fields(line: str) -> Column:
    """Split a CSV line into fields, preserving quotes.

    `from_csv` requires the field count up front and cannot distinguish a record with missing
    fields from one with trailing empty fields.
    """
    return F.expr(_render_sql(_SPLIT_SQL, line))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_PATTERNS["unclosed"])


def has_unquoted_line_break(record: Column, newline: str) -> Column:
    """Check whether a record contains an unquoted `newline` character, ignoring trailing ones."""
    field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,{newline}]*+'
    has_inner_break = record.contains(newline) & (
        F.instr(record, newline) < F.length(record)
    )
    return has_inner_break & record.rlike(
        rf"\A(?:{field_pattern},)*+{field_pattern}{newline}++(?!\z)"
    )


def unquote_field(field: str) -> Column:
    """Unquote a CSV field. Return null if it is empty or has an unclosed quote."""
    return F.expr(_render_sql(_UNQUOTE_SQL, field))


def parse_csv_line(line: str) -> Column:
    """Split a CSV line into fields and unquote each one as in `unquote_field`."""
    return F.expr(
        f"transform({_render_sql(_SPLIT_SQL, line)}, field -> {_render_sql(_UNQUOTE_SQL, 'field')})"
    )


def cast_to_declared_type(expr: str, data_type: DataType) -> Column:
    """Cast `expr` to one of the model's types, ignoring spaces around numbers and timestamps.

    * Strings are unchanged.
    * Integers are 64-bit and may be written as `7` or `7.0`.
    * Monetary amounts are plain decimals, rounded to cents with ties away from zero.
    * Timestamps are ISO dates with optional time and offset, converted to UTC in whole seconds.
    """
    return F.expr(_render_sql(_CAST_SQL_BY_TYPE[data_type], expr))
