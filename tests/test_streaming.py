"""Verify that streaming jobs produce the same table regardless of batching, restarts or replays."""

import os
import random

import pyarrow.parquet as pq
import pytest

from reviewprep.queries import streams_sql
from reviewprep.schemas import DELIVERED_REVIEW
from reviewprep.sources.tables import read_reviews_and_lookups, stream_reviews
from reviewprep.streaming import current, features, ingest, products, reports
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    review,
    make_reviews_df,
    small_lookups,
    write_files,
)


class StreamingJobHarness:
    """An append-only reviews source table and the work directory of a job that consumes it."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        self._table = root / "reviews.parquet"
        self._table.mkdir()
        self.folder = str(root / "job")

    def deliver(self, rows):
        path = self._table / f"part-{len(list(self._table.iterdir()))}.parquet"
        pq.write_table(arrow_table(DELIVERED_REVIEW, rows), path)

    def stream(self):
        return stream_reviews(self._spark, str(self._root), max_files_per_batch=1)


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def _remove_last_checkpoint_commit(root):
    """Simulate a job stopping after writing its last batch but before the checkpoint commit."""
    commits_dir = root / "job" / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


JOBS = {
    "missing report": (
        lambda stream_df, history_df, lookups, job_dir: reports.daily_missing_report(
            stream_df, job_dir
        ),
        streams_sql.STREAM_MISSING_REPORT,
    ),
    "weekly usable": (
        lambda stream_df, history_df, *args: reports.weekly_usable_reviews(
            stream_df, *args
        ),
        streams_sql.STREAM_WEEKLY_USABLE,
    ),
    "product modes": (
        lambda stream_df, history_df, lookups, job_dir: products.product_modes(
            stream_df, job_dir
        ),
        streams_sql.STREAM_PRODUCT_MODES,
    ),
    "current reviews": (
        lambda stream_df, history_df, lookups, job_dir: current.current_reviews(
            stream_df, job_dir
        ),
        streams_sql.STREAM_UPSERT_REVIEWS,
    ),
    "features": (features.prepare_arrivals, streams_sql.STREAM_PREPARE_REVIEWS),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_rows_and_replay(
    spark, odd_tables, deliveries, tmp_path, name
):
    build_job, sql = JOBS[name]
    settings_before = spark.conf.getAll
    history_df, lookups = read_reviews_and_lookups(spark, odd_tables)
    rows = read_rows(odd_tables, "reviews")
    random.Random(8).shuffle(rows)

    deliveries.deliver(rows[:100])
    deliveries.deliver(rows[100:250])
    build_job(deliveries.stream(), history_df, lookups, deliveries.folder).catch_up()
    _remove_last_checkpoint_commit(tmp_path)
    deliveries.deliver(rows[250:])
    result_df = build_job(
        deliveries.stream(), history_df, lookups, deliveries.folder
    ).catch_up()
    assert_matches_sql(result_df, sql, odd_tables)
    assert spark.conf.getAll == settings_before


def test_running_job_compacts_table_as_product_mode_changes(deliveries, tmp_path):
    for title in "bbaaabbbc":
        deliveries.deliver([review(product_title=title)])
    job = products.product_modes(deliveries.stream(), deliveries.folder)
    query = job.start(every="10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(tmp_path.glob("job/table/batches-*0-*7"))
    assert_same_rows(job.read(), [("A", 9, 10, "b", 1)])


def test_upsert_breaks_ties_on_raw_text_and_quarantines_null_ids(spark, deliveries):
    deliveries.deliver([review(review_body="~a", product_id=None), review(_c0=None)])
    deliveries.deliver([review(review_body="z"), review(_c0=None)])
    result_df = current.current_reviews(
        deliveries.stream(), deliveries.folder
    ).catch_up()
    assert_same_rows(result_df.select("review_body", "product_id"), [("a", None)])
    assert spark.read.parquet(current.quarantine_path(deliveries.folder)).count() == 2


def test_stores_raw_text_only_when_changed_by_cleaning(spark, deliveries, tmp_path):
    deliveries.deliver(
        [review(_c0=1, review_body="b"), review(_c0=2, review_body="<i>b")]
    )
    current.current_reviews(deliveries.stream(), deliveries.folder).catch_up()
    files = [str(path) for path in (tmp_path / "job" / "table").rglob("*.parquet")]
    stored_df = spark.read.parquet(*files).select("_c0", "raw.review_body.text")
    assert_same_rows(stored_df, [(1, None), (2, "<i>b")])

    deliveries.deliver([review(_c0=1, review_body="a"), review(_c0=2, review_body="a")])
    result_df = current.current_reviews(
        deliveries.stream(), deliveries.folder
    ).catch_up()
    assert_same_rows(result_df.select("_c0", "review_body"), [(1, "b"), (2, "a")])


def test_restart_reuses_saved_model_and_statistics(spark, deliveries):
    initial_rows = [
        review(review_body="long " * 9),
        review(review_body="no", helpful=False),
    ]
    for rows in (initial_rows, [review(review_body="changed since")]):
        deliveries.deliver([review(split="test", review_body="middling length")])
        history_df = make_reviews_df(spark, rows)
        lookups = small_lookups(spark)
        job = features.score_review_stream(
            deliveries.stream(), history_df, lookups, deliveries.folder
        )
        scores_df = job.catch_up()
    before, after = [row.probability for row in scores_df.collect()]
    assert 0 < before == after < 1


def test_rejects_bracketed_source_path_to_prevent_duplicate_reads(spark, tmp_path):
    with pytest.raises(ValueError, match="brackets"):
        stream_reviews(spark, str(tmp_path / "tables[1]"))


def test_ingests_each_new_shard_exactly_once(spark, tmp_path):
    data_dir = tmp_path / "data"

    def run_ingestion():
        job = ingest.ingest_shards(
            spark, str(data_dir), str(tmp_path / "job"), max_files_per_batch=2
        )
        return job.catch_up().select("split", "file_name", "_c0", "review_body")

    write_files(data_dir, {"notes.txt": "not a shard\n", "category.json": "[]"})
    assert_same_rows(run_ingestion(), [])
    write_files(data_dir, {"train 1.csv": ",review_body\n1,<b>a</b>\n2,!!!\n"})
    run_ingestion()
    _remove_last_checkpoint_commit(tmp_path)
    write_files(data_dir, {"test-1.csv": "review_body,_c0\n ,3\n"})
    write_files(data_dir, {"train[2].csv": ",review_body\n1,a\n"})
    os.utime(data_dir / "test-1.csv", (86_400, 86_400))
    assert_same_rows(
        run_ingestion(),
        [
            ("train", "train 1.csv", 1, "a"),
            ("train", "train 1.csv", 2, None),
            ("train", "train[2].csv", 1, "a"),
            ("test", "test-1.csv", 3, " "),
        ],
    )


@pytest.mark.parametrize("name", ["_train2.csv", "train2.csv._COPYING_", "train:2.csv"])
def test_rejects_shard_names_that_stream_would_skip(spark, tmp_path, name):
    data_dir = write_files(tmp_path / "data", {"_SUCCESS": "", name: ",vine\n1,Y\n"})
    with pytest.raises(ValueError, match=f"rename {name}$"):
        ingest.ingest_shards(spark, data_dir, str(tmp_path / "job")).catch_up()
