"""End-to-end tests for the report jobs, from CSV files on disk to published datasets."""

from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom import Period
from orderloom.operators.export import order_export


def read_in_file_order(store, table_name):
    """Return a stored table's rows as dictionaries, in part file order."""
    part_files = sorted(Path(store.paths(table_name)[0]).glob("part-*"))
    return [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]


def test_period_validation_defaults_and_boundaries():
    with pytest.raises(ValueError, match="negative"):
        Period(days=-5)
    utc_plus_3 = timezone(timedelta(hours=3))
    assert Period(1, datetime(2024, 3, 3, 2, tzinfo=utc_plus_3)).cutoff == datetime(
        2024, 3, 1, 23
    )
    assert abs(Period().as_of - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=1
    )
    monthly_periods = Period(90, datetime(2025, 1, 15, 8)).at_month_starts(2)
    assert [period.as_of for period in monthly_periods] == [
        datetime(2024, 12, 1),
        datetime(2025, 1, 1),
    ]
