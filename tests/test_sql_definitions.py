"""Compare each query with its reference SQL definition on the sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lodgebook.catalog import has_sql_definition, discover_queries, get_sql_definition
from tests.support.rows import (
    assert_rows_equal,
    create_cluster_like_session,
    connect_duckdb,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir) -> dict[str, str]:
    return {"given": f"{data_root}/sf0.001", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since query planning dominates runtime on small tables."""

    def run_query(
        session: SparkSession, name: str, tables: str
    ) -> tuple[list[str], list]:
        df = QUERIES[name](session, folders[tables])
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            (
                create_cluster_like_session(spark)
                if case["tables"] == "awkward"
                else spark.newSession()
            ),
            **case,
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = connect_duckdb(folders[tables]).sql(get_sql_definition(name))
    columns, rows = results[name, tables].result()
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_handles_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert len(rows) == (366 if name == "arrivals_forecast" else 0)
