"""Compare reports with their reference SQL on generated tables with ties, missing data and boundary values."""

import pytest

from haggle.definitions import has_sql_definition
from haggle.queries import QUERIES
from haggle.reports import queries as reports
from tests.support import assert_matches_reference_sql

REPORTS = [
    name for name in QUERIES if hasattr(reports, name) and has_sql_definition(name)
]


@pytest.fixture(scope="module")
def comparisons(spark, edgy_tables, as_if_large, start_ahead):
    return start_ahead(
        lambda name: assert_matches_reference_sql(
            QUERIES[name](spark, edgy_tables), name, edgy_tables
        )
    )


@pytest.mark.parametrize("name", [*REPORTS, "build_offers"])
def test_query_matches_reference_sql_on_edge_cases(comparisons, name):
    comparisons[(name,)].result()
