"""Check that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billwright.cli import discover_jobs
from billwright.plain_sql import build_sql_statement, list_sql_statements
from tests.support import to_multiset, connect_duckdb

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_sql_statements()
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since query planning dominates on small tables."""
    # Run the edge-case tables through the large-data code paths: salted shuffle joins and
    # multiple partitions.
    large_scale_session = spark.newSession()
    large_scale_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_scale_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )
    sessions = {"small_tables": spark, "odd_tables": large_scale_session}
    dataset_dirs = {dataset: request.getfixturevalue(dataset) for dataset in sessions}

    def run_job(name, dataset):
        result_df = JOBS[name](sessions[dataset], dataset_dirs[dataset])
        return result_df.columns, to_multiset(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, name, tables):
    connection = connect_duckdb(request.getfixturevalue(tables))
    expected = connection.sql(build_sql_statement(name))

    columns, rows = results[name, tables].result()

    assert columns == expected.columns
    assert rows == to_multiset(expected.fetchall())
    assert rows, "the tables give this job nothing to show"
