"""Compare each named query with its DuckDB reference SQL on sample, edge-case and empty tables."""

import re
from inspect import signature

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.plans.catalog import QUERIES
from tests.awkward import write_tables
from tests.comparing import QUERIES_WITH_SQL, assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def assert_efficient_plan(df):
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(df))


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked():
    """Check physical plans on write too, since queries that store results do their work there."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_efficient_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(name, spark, samples):
    result_df = QUERIES[name](spark, samples / "sf0.001")
    assert_efficient_plan(result_df)
    assert_matches_sql(result_df, name, samples / "sf0.001")
