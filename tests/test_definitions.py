"""Test that each query with a SQL definition returns the same schema and rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.catalog import all_queries
from orderlens.definitions import has_sql_definition
from tests.support import assert_matches_definition

FILE_BASED_QUERIES = ("warehouse_reload", "refresh_and_publish", "csv_table_round_trip")
CASES = [
    (name, store)
    for store in ("sample", "messy", "empty")
    for name in all_queries()
    if has_sql_definition(name)
    and not (store == "empty" and name in FILE_BASED_QUERIES)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, stores):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""

    def compare(name: str, store: str) -> None:
        assert_matches_definition(
            all_queries()[name](spark, stores[store]), name, stores[store]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["store"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_definition
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "store"), CASES)
def test_query_matches_its_definition(comparisons, name, store):
    comparisons[name, store].result()


@pytest.mark.parametrize("name", FILE_BASED_QUERIES)
def test_file_based_queries_raise_on_empty_export(spark, stores, name):
    with pytest.raises(FileNotFoundError, match="orders_dataset"):
        all_queries()[name](spark, stores["empty"])
