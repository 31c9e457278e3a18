"""Tests for the CSV sink, KeyedTable and the shared scratch directory."""

import itertools
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from reviewprep import scratch
from reviewprep.operators.joins import BROADCAST_LIMIT_SETTING
from reviewprep.session import session_settings
from reviewprep.sources.keyed_table import KeyedTable
from reviewprep.sources.split_csv import read_split_csv, write_split_csv
from reviewprep.sources.tables import overwrite_table
from reviewprep.storage import Storage
from tests.support import assert_same_rows, frame, physical_plan

DYNAMIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings covering every character that a CSV reader or writer might treat specially.
    characters = 'a ,"\\\n\r\t\x00\ufeff#N\x85😀'
    combinations = [itertools.product(characters, repeat=length) for length in range(4)]
    texts = [None, "null", "NaN", *map("".join, itertools.chain(*combinations))]
    rows = [(split, text, text) for text in texts for split in ("train", "007")]
    df = frame(spark, "split string, first string, last string", rows)
    write_split_csv(df, str(tmp_path))
    assert_same_rows(read_split_csv(spark, str(tmp_path), df.schema), rows)


def test_csv_sink_writes_header_escapes_quotes_and_overwrites_all_partitions(
    spark, tmp_path
):
    schema = "split string, n double, text string"
    with session_settings(spark, DYNAMIC_OVERWRITE_CONF):
        write_split_csv(
            frame(spark, schema, [("old", 0.0, ""), ("test", 0.0, "")]), str(tmp_path)
        )
        write_split_csv(frame(spark, schema, [("test", 1 / 3, 'a "b"')]), str(tmp_path))
    (csv_file,) = tmp_path.glob("*/*.csv")
    assert csv_file.parent.name == "split=test"
    assert csv_file.read_text() == f'n,text\n{1 / 3},"a ""b"""\n'


def test_overwrite_table_removes_stale_partitions(spark, tmp_path):
    with session_settings(spark, DYNAMIC_OVERWRITE_CONF):
        for rows in ([("old", 1), ("test", 2)], [("test", 3)]):
            df = frame(spark, "split string, n int", rows)
            assert_same_rows(overwrite_table(df, str(tmp_path), ["split"]), rows)


@pytest.fixture
def keyed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])

    def upsert(batch_id, *rows):
        table.upsert(frame(spark, "key int, value string", rows), batch_id)

    return table, upsert


def test_read_returns_latest_values_and_ignores_uncommitted_batches(keyed, tmp_path):
    table, upsert = keyed
    assert table.last_batch() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    upsert(0, (1, "a"), (2, "b"), (None, "c"))
    upsert(1, (1, None), (None, "d"))
    upsert(2, (2, "half written"), (3, "half written"))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.last_batch() == 1
    assert_same_rows(table.read(), [(1, None), (2, "b"), (None, "d")])
    upsert(2, (2, "e"))
    assert_same_rows(table.read(), [(1, None), (2, "e"), (None, "d")])


def test_compaction_preserves_rows_and_superseded_files(keyed):
    table, upsert = keyed
    for batch_id in range(3):
        upsert(batch_id, (batch_id, "own"), (9, f"batch {batch_id}"))
    table.compact(min_parts=4)
    assert table.superseded() == []
    table.compact(min_parts=3)
    upsert(2, (2, "own"), (9, "batch 2"))
    upsert(3, (0, "new"))
    assert_same_rows(table.read(), [(0, "new"), (1, "own"), (2, "own"), (9, "batch 2")])
    superseded_paths = [Path(path.removeprefix("file:")) for path in table.superseded()]
    assert len(superseded_paths) == 3 and all(
        path.exists() for path in superseded_paths
    )


def test_compaction_merges_small_batches_without_rewriting_large_base(keyed):
    table, upsert = keyed
    upsert(0, *[(key, str(key)) for key in range(20_000)])
    for batch_id in (1, 2, 3):
        upsert(batch_id, (0, f"batch {batch_id}"))
    table.compact(min_parts=3)
    assert sorted(path[-1] for path in table.superseded()) == ["1", "2", "3"]
    assert_same_rows(table.read().filter("key < 2"), [(0, "batch 3"), (1, "1")])


def test_stage_writes_to_shared_directory(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in scratch.stage(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_directory(master):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_large_table_merges_only_changed_keys(spark, tmp_path):
    merge_input_counts = []

    def merge_by_max_value(df):
        merge_input_counts.append(df.count())
        return df.groupBy("key").max("value").toDF("key", "value")

    table = KeyedTable(spark, str(tmp_path), ["key"], merge_by_max_value)
    table.upsert(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "0 AS value"), 0
    )
    table.upsert(frame(spark, "key long, value int", [(None, 1), (7, 1), (-1, 1)]), 1)
    current_df = table.read()
    assert merge_input_counts == [5]
    unchanged_rows_plan = physical_plan(current_df).partition("HashAggregate")[0]
    assert (
        "LeftAnti" in unchanged_rows_plan
        and "hashpartitioning" not in unchanged_rows_plan
    )
    assert_same_rows(current_df.groupBy("value").count(), [(0, 49_998), (1, 3)])
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        assert_same_rows(table.read().groupBy("value").count(), [(0, 49_998), (1, 3)])


def test_intermediate_results_are_deleted_on_application_exit(tmp_path):
    settings = {"spark.master": "local[1]", "spark.ui.enabled": "false"}
    settings[scratch.CHECKPOINT_SETTING] = str(tmp_path)
    script = f"""if True:
        from reviewprep import scratch, session
        rows = session.build_session(settings={settings!r}).range(3)
        kept = scratch.checkpoint(scratch.stage(rows, "rows"))
    """
    repo_root = Path(scratch.__file__).parents[1]
    # Capturing output also waits for the JVM to exit, because it inherits the same pipes.
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=repo_root, check=True, capture_output=True, timeout=120)
    assert list(tmp_path.glob("*")) and not list(tmp_path.glob("*/*"))


def test_with_deterministic_order_stages_only_shuffled_input(spark):
    df = spark.range(50).filter("id > 5")
    assert scratch.with_deterministic_order(df, "rows") is df
    assert "Exchange" not in physical_plan(
        scratch.with_deterministic_order(df.repartition(3), "rows")
    )


def test_remove_early_ignores_directories_not_created_by_application(spark, tmp_path):
    Storage(spark, str(tmp_path)).remove_early(str(tmp_path))
    assert tmp_path.exists()
