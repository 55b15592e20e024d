"""Order analytics on Spark: load, deduplicate, validate, report on and track order data."""

from orderloom.model import OrderTables, Period
from orderloom.session import build_session

__all__ = ["OrderTables", "Period", "build_session"]
