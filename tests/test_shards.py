"""Tests for shard routing, reading, schema inference and validation with synthetic bad records."""

import csv
import datetime
import gzip
import io
import itertools

import pytest

from reviewprep.schemas import RAW_COLUMNS, text_schema
from reviewprep.session import session_settings
from reviewprep.sources import shards as shards_module
from reviewprep.sources.folder import MissingInputError, list_folder
from reviewprep.sources.inference import (
    infer_shard_types,
    read_inferred,
    merge_shard_types,
)
from reviewprep.sources.shards import Shards, read_shards
from reviewprep.sources.validation import validate_records
from tests.support import assert_same_rows, physical_plan, write_files

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def _shards(spark, data_dir, files):
    return Shards.in_folder(spark, write_files(data_dir, files), all_splits=False)


@pytest.fixture(params=["directly", "on executors"])
def either_header_fetch(request, monkeypatch):
    if request.param == "on executors":
        monkeypatch.setattr(shards_module, "DIRECT_HEADER_LIMIT", 0)


def test_routes_files_by_name_before_first_dot(spark, tmp_path):
    expected = [
        ("test_train.csv", "train", True),
        ("latest.csv", "test", False),
        ("validation", "validation", False),
        ("category-v2.json", "category", False),
        ("marketplace.category.json", "marketplace", False),
        ("Train.csv", "ignored", False),
        ("x.train.csv", "ignored", False),
        (".train", "ignored", False),
        ("_SUCCESS", "ignored", False),
    ]
    write_files(tmp_path, {name: "" for name, *_ in expected})
    write_files(tmp_path / "train-subfolder", {"train.csv": ""})
    assert_same_rows(list_folder(spark, str(tmp_path)).drop("path"), expected)


def test_routes_files_with_custom_patterns(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"latest.csv": "", "test-1.csv": "", "dev-1.csv": ""}
    )
    routed_df = list_folder(spark, data_dir, {"test": "^test", "validation": "^dev"})
    assert_same_rows(
        routed_df.select("file_name", "role"),
        [
            ("latest.csv", "ignored"),
            ("test-1.csv", "test"),
            ("dev-1.csv", "validation"),
        ],
    )


@pytest.mark.parametrize("name", ["_train.csv", "train2.csv._COPYING_", "train:2.csv"])
def test_rejects_shard_names_that_spark_would_skip(spark, tmp_path, name):
    with pytest.raises(ValueError, match=f"rename {name}$"):
        _shards(
            spark, tmp_path, {"train.csv": ",vine\n1,Y\n", name: ",vine\n1,Y\n"}
        ).read()


def test_ingestion_and_validation_use_same_record_boundaries(spark, tmp_path):
    lines = [
        ",a,b",
        "\t",
        "\x01",
        '2,a,"',
        "3,a,b" + ",x" * 21_000,
        '4,"' + '""' * 50_000,
        "5,,",
    ]
    shards = _shards(
        spark, tmp_path, {"train.csv": "\n".join(lines), "test.csv": "\t\n6\n"}
    )
    expected = [
        ("\t", None, None),
        ("\x01", None, None),
        ("2", "a", None),
        ("3", "a", "b"),
    ]
    expected += [("4", '"' * 50_000, None), ("5", None, None), (None, None, None)]
    records_df = shards.read(text_schema(["_c0", "a", "b"]))
    assert_same_rows(records_df.select("_c0", "a", "b"), expected)
    assert sum(df.count() for df in validate_records(shards)) == len(expected)
    assert (
        records_df.sparkSession is spark
        and physical_plan(records_df).count("FileScan") == 1
    )


def test_inference_and_validation_return_empty_without_shards(spark, tmp_path):
    shards = _shards(spark, tmp_path, {"notes.txt": "none yet"})
    assert infer_shard_types(shards).isEmpty()
    assert all(df.isEmpty() for df in validate_records(shards))


def test_reads_multiline_records_when_enabled(spark, tmp_path):
    shards = _shards(
        spark, tmp_path, {"train.csv": ',review_body\n1,"two\nlines"\n2,one\n'}
    )
    records_df = Shards.open(spark, shards.files, multi_line=True).read()
    assert_same_rows(
        records_df.select("_c0", "review_body"), [(1, "two\nlines"), (2, "one")]
    )


def test_error_lists_all_missing_splits(spark, tmp_path):
    with pytest.raises(MissingInputError, match="for: test, validation$"):
        read_shards(spark, write_files(tmp_path, {"train.csv": ",vine\n"}))


def test_reads_each_shard_once_using_its_own_header(
    spark, tmp_path, either_header_fetch
):
    data_dir = tmp_path / "data [1] 5%"
    files = {
        "train-a.csv": ",vine,marketplace_id\n1,Y,7\n",
        "train [b]+%20é.csv": '\ufeff"",marketplace_id,other,"vine"\r\n2,8,x,N\r\n3,9,y,Y\r\n',
        "train-header-only.csv": ",vine\n",
        "train-empty.csv": "",
        "test.csv": "marketplace_id,Vine\n4,Y\n4,Y",
        "test-blank-header.csv": "\n6\n",
    }
    write_files(data_dir, files)
    (data_dir / "validation.csv.gz").write_bytes(gzip.compress(b",vine\n5,N\n"))
    records_df = read_shards(spark, str(data_dir))
    assert_same_rows(
        records_df.select("split", "file_name", "_c0", "vine", "marketplace_id"),
        [
            ("train", "train-a.csv", 1, "Y", 7),
            ("train", "train [b]+%20é.csv", 2, "N", 8),
            ("train", "train [b]+%20é.csv", 3, "Y", 9),
            ("test", "test.csv", None, None, 4),
            ("test", "test.csv", None, None, 4),
            ("test", "test-blank-header.csv", 6, None, None),
            ("validation", "validation.csv.gz", 5, "N", None),
        ],
    )


def test_read_preserves_malformed_records(spark, tmp_path):
    lines = [
        "a,b",
        "",
        "  ",
        "a,b",
        "1",
        "1,2,3",
        '"",',
        ' x ,"open, ""ended',
        "#c,d\\",
    ]
    shards = _shards(spark, tmp_path, {"train.csv": "\n".join(lines)})
    assert_same_rows(
        shards.read(text_schema("ab")).select("a", "b"),
        [
            ("a", "b"),
            ("1", None),
            ("1", "2"),
            (None, None),
            (" x ", 'open, "ended'),
            ("#c", "d\\"),
        ],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_ingestion_and_validation_preserve_special_characters(spark, tmp_path, quoting):
    texts = [
        "".join(characters)
        for characters in itertools.product('a ,"\\\x00😀', repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [("vine", "review_body"), *zip(texts, texts)]
    )
    shards = _shards(spark, tmp_path, {"train.csv": buffer.getvalue()})
    for df in (shards.read(), validate_records(shards)[0]):
        assert_same_rows(df.select("vine", "review_body"), zip(texts, texts))


def test_large_shard_is_split_across_partitions(spark, tmp_path, either_header_fetch):
    lines = [
        ",vine",
        *[f"{n},Y" if n % 97 else f"{n},Y,surplus" for n in range(2, 1000)],
    ]
    files = {
        "train.csv": "\n".join(lines),
        "test.csv": ",vine\n2,Y\n",
        "latest.csv": ",vine\n2,Y",
    }
    with session_settings(spark, SMALL_PARTITION_CONF):
        shards = _shards(spark, tmp_path, files)
        assert shards.read().rdd.getNumPartitions() > 8
        assert_same_rows(shards.read().select("_c0"), zip([2, 2, *range(2, 1000)]))
        valid_df, invalid_df = validate_records(shards)
        assert_same_rows(invalid_df.select("line_no"), zip(range(97, 1000, 97)))
        assert_same_rows(
            valid_df.select("_c0"), zip([2, 2, *(n for n in range(2, 1000) if n % 97)])
        )


def test_invalid_records_report_first_failed_check(spark, tmp_path):
    header = ",review_date,vine"
    reason_by_line = {
        header: "repeated_header",
        '1,2023-01-01,"open': "bad_quoting",
        '1,2023-01-01,12" wide': "bad_quoting",
        '"1"x,,,': "bad_quoting",
        '1,,"': "bad_quoting",
        "x,": "field_count",
        "\t": "field_count",
        '1,,"a,b",': "field_count",
        "12.0,never,Y": "bad_integer",
        "1,2023-02-30,Y": "bad_date",
    }
    lines = [header, "", "  ", ",,", '"7",2023-01-01,"a,""b"""', *reason_by_line]
    valid_df, invalid_df = validate_records(
        _shards(spark, tmp_path, {"test.csv": "\n".join(lines)})
    )
    assert_same_rows(
        invalid_df,
        [
            ("test.csv", n, "test", reason_by_line[line], line)
            for n, line in enumerate(reason_by_line, 6)
        ],
    )
    assert set(RAW_COLUMNS) < set(valid_df.columns)
    assert_same_rows(
        valid_df.select("_c0", "review_date", "vine"),
        [(None, None, None), (7, datetime.date(2023, 1, 1), 'a,"b"')],
    )


def test_types_are_inferred_per_file_and_widened_across_files(spark, tmp_path):
    files = {
        "train.csv": ",id,price,day,flag,none\n1,3000000000,1,2023-01-01,True,\n2,1,.5,,FALSE,\n",
        "test.csv": ",id,day,flag\n1,12.0,2023-02-30,\n",
    }
    shards = _shards(spark, tmp_path, files)
    assert_same_rows(
        read_inferred(shards).select("id", "price", "day", "flag"),
        [
            (3_000_000_000, 1.0, "2023-01-01", True),
            (1, 0.5, None, False),
            (12, None, "2023-02-30", None),
        ],
    )
    types_df = infer_shard_types(shards)
    assert_same_rows(
        types_df.select(
            "split", "position", "column_name", "inferred_type", "n_values"
        ),
        [
            ("train", 1, "_c0", "int", 2),
            ("train", 2, "id", "bigint", 2),
            ("train", 3, "price", "double", 2),
            ("train", 4, "day", "date", 1),
            ("train", 5, "flag", "boolean", 2),
            ("train", 6, "none", "string", 0),
            ("test", 1, "_c0", "int", 1),
            ("test", 2, "id", "double", 1),
            ("test", 3, "day", "string", 1),
            ("test", 4, "flag", "string", 0),
        ],
    )
    assert merge_shard_types(types_df) == {
        "_c0": "int",
        "id": "whole",
        "day": "string",
        "price": "double",
        "flag": "boolean",
        "none": "string",
    }
