"""Tests for the folder-based jobs and their CLI."""

from collections import defaultdict
from pathlib import Path

import pytest

from reviewprep import cli
from reviewprep.plans import folder_jobs
from reviewprep.plans.preparation import prepare
from reviewprep.schemas import FEATURE_COLUMNS, RAW_COLUMNS
from reviewprep.sources.folder import DataFolder, MissingInputError
from reviewprep.sources.lookups import Lookups
from reviewprep.sources.shards import read_shards
from tests.support import assert_same_rows, data_dir, read_rows, write_files

HEADER = ",".join(["", *RAW_COLUMNS[1:]])

# Synthetic input files. Category 1 is duplicated, and the test shard has two extra columns.
FILES = {
    "train-1.csv": f"{HEADER},helpful\n1,A,10,Lamp,N,Y, Good! ,abcd,2023-01-01,1,1,True\n",
    "train-2.csv": f"{HEADER},helpful\n2,A,10,Lamp,N,Y,Bad,!!!,2023-01-01,1,1,False\n",
    "test-1.csv": (
        f"{HEADER},price,stars\n"
        "3,,,,Y,,,ab,2023-01-03,2,1,1.5,4\n"
        "4,B,,Mug,,N,,ab,bad,,1,,\n"
        "5,B,,Mug,Y,N,,ab,2023-01-03,2,7.0,4,4\n"
    ),
    "validation-1.csv": f"{HEADER}\n",
    "category.json": '[{"id": 1, "name": "a"}, {"id": 1, "name": "b"}, {"id": 7}]',
    "marketplace.json": '{"id": {"0": 1, "1": 2}, "name": {"0": "North"}}',
}


@pytest.fixture
def data(tmp_path):
    return write_files(tmp_path / "data", FILES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_run_folder_reports_before_writing_and_reconciles_row_counts(
    spark, data, output
):
    output_existed_at_report = []
    result = folder_jobs.run_folder(
        spark,
        data,
        str(output),
        report=True,
        preprocess=True,
        deliver_report=lambda report: output_existed_at_report.append(output.exists()),
    )
    assert output_existed_at_report == [False]
    (validation_file,) = output.glob("split=validation/*.csv")
    assert validation_file.read_text() == ",".join(FEATURE_COLUMNS) + "\n"
    assert_same_rows(
        result.features,
        [
            ("train", 1, "A", "Lamp", " Good ", "abcd", 1, 1, 1, 0, 0, 1.0, 1.0),
            ("test", 3, None, "", "", "ab", 2, 1, 0, 1, 2, None, 1.0),
            ("test", 4, "B", "Mug", "", "ab", 2, 1, 0, 1, 2, None, 1.0),
            ("test", 5, "B", "Mug", "", "ab", 2, 1, 0, 1, 2, None, 1.0),
        ],
    )
    assert_same_rows(
        result.reconcile(),
        [
            ("train", 2, 2, 0, 1, 1),
            ("test", 1, 3, 13, 3, 0),
            ("validation", 1, 0, 0, 0, 0),
        ],
    )


def test_preprocess_overwrites_stale_output_with_prepared_sample_data(
    spark, tmp_path, output
):
    tables_dir = data_dir("sf0.001")
    files = defaultdict(str)
    for row in sorted(
        read_rows(tables_dir, "shard_lines"), key=lambda row: row["line_no"]
    ):
        files[row["file_name"]] += row["line_text"] + "\n"
    files.update(tuple(row.values()) for row in read_rows(tables_dir, "lookup_files"))
    input_dir = write_files(tmp_path / "data", files)
    write_files(output, {"stale.csv": "left over\n"})

    output_df = folder_jobs.preprocess_folder(spark, input_dir, str(output))
    lookups = Lookups.in_folder(spark, DataFolder.open(spark, input_dir))
    assert_same_rows(
        output_df, prepare(read_shards(spark, input_dir), lookups), tolerance=0
    )
    headers = {file.read_text().partition("\n")[0] for file in output.rglob("*.csv")}
    assert headers == {",".join(FEATURE_COLUMNS)}


def test_infer_schema_keeps_extra_columns_and_imputes_by_type(spark, data, output):
    df = folder_jobs.preprocess_folder(spark, data, str(output), infer_schema=True)
    assert df.dtypes[-3:] == [
        ("helpful", "boolean"),
        ("price", "double"),
        ("stars", "int"),
    ]
    assert_same_rows(
        df.select(
            "_c0", "marketplace_id", "product_category_id", "helpful", "price", "stars"
        ),
        [
            (1, 1, 1, True, None, None),
            (3, 2, 1, None, 1.5, 4),
            (4, 2, 1, None, 2.75, 4),
            (5, 2, 7, None, 4.0, 4),
        ],
    )


def test_review_columns_keep_inferred_types_and_are_imputed_by_type(
    spark, output, tmp_path
):
    header = ",product_parent,vine,marketplace_id,product_category_id\n"
    files = {name: text for name, text in FILES.items() if name.endswith(".json")}
    files |= {"train": header, "validation": header}
    files["test"] = f"{header}1,1.5,True,1,1\n2,,,1,1\n3,2.5,true,1,1\n4,2,False,1,1\n"
    input_dir = write_files(tmp_path / "typed", files)
    df = folder_jobs.preprocess_folder(spark, input_dir, str(output), infer_schema=True)
    assert_same_rows(
        df.select("_c0", "product_parent", "vine", "verified_purchase"),
        [(1, 1.5, 1, 0), (2, 2.0, 1, 0), (3, 2.5, 1, 0), (4, 2.0, 0, 0)],
    )


def test_report_with_inferred_schema_covers_all_input_columns(spark, data, capsys):
    write_files(Path(data), {"test-2.csv": ",stars,stars,\n6,3000000000,x,y\n"})
    report_df = folder_jobs.report_missing_values(spark, data, infer_schema=True)
    assert report_df.count() == 12 + 13
    assert_same_rows(
        report_df.filter("column_name IN ('helpful', 'price', 'stars', 'review_date')"),
        [
            ("train", "helpful", "boolean", "categorical", 2, 0),
            ("train", "review_date", "date", "categorical", 2, 0),
            ("test", "review_date", "string", "categorical", 4, 1),
            ("test", "price", "double", "numeric", 4, 2),
            ("test", "stars", "bigint", "numeric", 4, 1),
        ],
    )
    cli.main(["--path-to-data", data, "--missing-val-report", "--infer-schema"])
    assert "price" in capsys.readouterr().out


def test_infer_schema_rejects_conflicting_column_names(spark, data, output):
    write_files(Path(data), {"train-3.csv": ",Vine,weekday,free\n"})
    with pytest.raises(ValueError, match="taken: Vine, weekday$"):
        folder_jobs.preprocess_folder(spark, data, str(output), infer_schema=True)


def test_quarantine_is_idempotent(spark, data, output):
    for _ in range(2):
        accepted_df, quarantine_df = folder_jobs.quarantine_folder(
            spark, data, str(output)
        )
        assert_same_rows(accepted_df.select("_c0"), zip([1, 2, 3]))
        errors_df = quarantine_df.select("line_no", "reason")
        assert_same_rows(errors_df, [(3, "bad_date"), (4, "bad_integer")])


def test_run_folder_fails_fast_and_lists_missing_inputs(spark, tmp_path, output):
    data = write_files(
        tmp_path / "data", {"train": HEADER, "test": HEADER, "category": "[]"}
    )
    with pytest.raises(MissingInputError, match="for: validation, marketplace$"):
        folder_jobs.run_folder(
            spark,
            data,
            str(output),
            report=True,
            preprocess=True,
            deliver_report=pytest.fail,
        )
    assert not output.exists()


@pytest.mark.parametrize("suffix", ["", "/", "/..", "/x/../"])
def test_rejects_output_path_that_would_overwrite_input(spark, data, suffix):
    with pytest.raises(ValueError, match="would destroy"):
        folder_jobs.preprocess_folder(spark, data, data + suffix)


def test_writes_nothing_without_flags(spark, data, output):
    assert (
        folder_jobs.run_folder(spark, data, str(output))
        == folder_jobs.FolderRunResult()
    )
    cli.main(["--path-to-data", data, "--output", str(output)])
    assert not output.exists()


def test_cli_flags_are_independent(spark, data, output, capsys):
    common_args = ["--path-to-data", data, "--output", str(output)]
    cli.main([*common_args, "--missing-val-report"])
    assert "review_headline" in capsys.readouterr().out
    assert not output.exists()
    cli.main([*common_args, "--preprocess"])
    assert "review_headline" not in capsys.readouterr().out
    assert list(output.glob("split=train/*.csv"))


def test_cli_reports_missing_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--path-to-data", str(tmp_path / "absent"), "--missing-val-report"])
    assert exc_info.value.code == 1
    assert "There is no folder" in capsys.readouterr().err
