"""Verify that every query with a DuckDB reference query returns the same result."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from reviewprep.queries.__main__ import main
from reviewprep.queries.catalog import TOPICS, discover_queries
from reviewprep.scratch import stage
from tests.support import assert_matches_sql, data_dir, physical_plan, write_tables

QUERIES_WITH_SQL = {
    name: (query, sql)
    for topic in TOPICS
    if find_spec(f"{topic.__name__}_sql")
    for name, query in discover_queries(topic).items()
    if (sql := getattr(import_module(f"{topic.__name__}_sql"), name.upper(), None))
}

# A single-partition exchange is only acceptable when it merges per-task partial aggregates.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"Python|CartesianProduct|NestedLoopJoin|Exchange SinglePartition(?!.*\n.*(partial_|keys=\[\]))"
)


def _assert_scalable_plan(df):
    plan = physical_plan(df)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan), plan


def _check(spark, name, tables):
    query, sql = QUERIES_WITH_SQL[name]
    tables = tables or data_dir("sf0.01")
    result_df = query(spark, tables)
    _assert_scalable_plan(result_df)
    assert_matches_sql(result_df, sql, tables)


@pytest.fixture(scope="module", autouse=True)
def intermediate_plans_are_checked_too(spark):
    """Assert a scalable plan for every DataFrame that a query checkpoints, collects or writes."""

    def add_plan_check(patch, target_cls, action, get_df):
        original = getattr(target_cls, action)

        def wrapper(self, *args, **kwargs):
            _assert_scalable_plan(get_df(self))
            return original(self, *args, **kwargs)

        patch.setattr(target_cls, action, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect"):
            add_plan_check(patch, type(spark.range(0)), action, lambda df: df)
        for action in ("parquet", "csv"):
            add_plan_check(patch, DataFrameWriter, action, lambda writer: writer._df)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, odd_tables):
    """Yield futures for the selected comparisons, run concurrently as each barely uses one core."""
    dataset_dirs = {"sample": None, "odd": odd_tables}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(_check, spark.newSession(), name, dataset_dirs[data])
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_unscalable_plan_is_detected_before_staging(spark):
    with pytest.raises(AssertionError, match="SinglePartition"):
        stage(spark.range(9).selectExpr("rank() OVER (ORDER BY id) AS place"), "ranks")


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_scalable_plan(checks, name, data):
    checks[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "prepare_with_product_fills",
        "product_families",
        "join_review_details",
        "orphan_keys",
        "impute_group_mode",
        "product_fill_rules",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_tables, no_broadcast, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_labelled_table",
        "refresh_split_statistics",
        "product_families",
        "csv_split_sink",
        "stream_prepare_reviews",
        "stream_upsert_reviews",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    query, sql = QUERIES_WITH_SQL[name]
    empty_tables = write_tables(tmp_path, [])
    assert_matches_sql(query(spark, empty_tables), sql, empty_tables)


def test_cli_lists_and_runs_queries(spark, odd_tables, tmp_path, capsys):
    main([])
    listing = capsys.readouterr().out
    assert all(query.__doc__ in listing for query in discover_queries(*TOPICS).values())

    output_path = str(tmp_path / "result")
    main(["value_counts", "--tables", odd_tables, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), QUERIES_WITH_SQL["value_counts"][1], odd_tables
    )


def test_cli_rerun_resumes_from_work_directory(spark, odd_tables, tmp_path):
    for run_name in ("first", "second"):
        path_args = [
            "--work",
            str(tmp_path / "work"),
            "--output",
            str(tmp_path / run_name),
        ]
        main(["stream_upsert_reviews", "--tables", odd_tables, *path_args])
        (batch_dir,) = tmp_path.glob("work/current-reviews/table/*")
        if run_name == "first":
            first_run_files = set(batch_dir.iterdir())
    assert set(batch_dir.iterdir()) == first_run_files
    resumed_df = spark.read.parquet(str(tmp_path / "second"))
    assert_matches_sql(
        resumed_df, QUERIES_WITH_SQL["stream_upsert_reviews"][1], odd_tables
    )
