"""Sums and ratios. Monetary values are decimals, so totals are exact regardless of row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def line_margin() -> Column:
    """Return revenue minus cost for an order line, exact to the cent."""
    return F.col("revenue") - F.col("cost")


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `condition`. Return 0 if there are no values to sum."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if `denominator` is 0."""
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def conversion_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half-even to 4 decimals (1/32 -> 0.0312). Return 0 if `denominator` is 0."""
    return (
        F.rint(F.coalesce(ratio(numerator, denominator), F.lit(0.0)) * 10_000) / 10_000
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimals to double for charts and notebooks, preserving row order."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
