"""Check that every query handles empty input tables."""

import pytest

from haggle.queries import QUERIES
from tests.support import create_data_folder

EMPTY_INPUT_ROW_COUNTS = {
    "feed_profile": 28,
    "approx_marketplace_reach": 15,
    "cleaning_funnel": 1,
    "row_counts": 1,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_ahead):
    empty_data_dir = create_data_folder(tmp_path_factory.mktemp("empty"))
    return start_ahead(lambda name: QUERIES[name](spark, empty_data_dir).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name):
    assert len(results[(name,)].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
