"""Tests for record- and column-oriented JSON lookups. The malformed files are synthetic."""

import json

from reviewprep.sources.folder import DataFolder
from reviewprep.sources.lookups import Lookups, read_categories, read_marketplaces
from tests.support import assert_same_rows, write_files


def _folder(spark, path, prefix, documents):
    files = {f"{prefix}-{i}.json": text for i, text in enumerate(documents)}
    return DataFolder.open(spark, write_files(path, files))


def test_reads_record_oriented_json(spark, tmp_path):
    documents = [
        r'[{"id": 1, "name": " Décor \"x\""}, {"name": "", "more": [1], "id": 2}, {"id": 3}]',
        '\ufeff [\n{"id": 3, "name": null},\n{}]\n',
        *[
            "[]",
            '{"id": 9, "name": "lone"}',
            "[1, 2]",
            "[null]",
            '[{"id": 9}',
            "[{'id': 9}]",
            "",
        ],
    ]
    assert_same_rows(
        read_categories(spark, _folder(spark, tmp_path, "category", documents)),
        [(1, ' Décor "x"'), (2, ""), (3, None), (3, None), (None, None)],
    )


def test_column_oriented_json_aligns_by_index_within_each_file(spark, tmp_path):
    documents = [
        '{"id": {"0": 3, "10": 2, "11": 7, "1": 0},'
        ' "name": {"10": "b", "0": "", "1": null, "5": "x"}}',
        '{"name": {"01": "other", "11": "c"}, "id": {"1": 5, "11": 6}}',
        *['[{"id": {"0": 9}}]', '{"id": 9, "name": "flat"}', '{"id": {"0": 9}', "null"],
    ]
    assert_same_rows(
        read_marketplaces(spark, _folder(spark, tmp_path, "marketplace", documents)),
        [(3, ""), (2, "b"), (7, None), (0, None), (5, None), (6, "c")],
    )


def test_skips_files_with_trailing_content(spark, tmp_path):
    suffixes = [" junk", " junk {0}", "{0}", ",{0}", "]", ",0]", "] [{0}"]
    layouts = [
        ("category", '[{"id":1,"name":"a"}]', read_categories),
        ("marketplace", '{"id":{"0":1},"name":{"0":"a"}}', read_marketplaces),
    ]
    for prefix, text, reader in layouts:
        documents = [
            f" {text}\r\n",
            *(text + suffix.format(text) for suffix in suffixes),
        ]
        assert_same_rows(
            reader(spark, _folder(spark, tmp_path, prefix, documents)), [(1, "a")]
        )


def test_id_and_name_columns_must_be_json_objects(spark, tmp_path):
    name_fields = [
        "",
        ',"name":null',
        ',"name":["a"]',
        ',"name":[]',
        ',"name":""',
        ',"name":{}',
    ]
    documents = [f'{{"id":{{"0":{i}}}{field}}}' for i, field in enumerate(name_fields)]
    folder = _folder(spark, tmp_path, "marketplace", [*documents, '{"name":{"0":"a"}}'])
    assert_same_rows(read_marketplaces(spark, folder), [(5, None)])


def test_values_with_mismatched_types_become_null(spark, tmp_path):
    entries = [
        (1, 5),
        (2, {"a": 1}),
        ("3", "5"),
        (4.5, True),
        (2**63, ["a"]),
        (-(2**63), "é"),
    ]
    expected = [
        (1, None),
        (2, None),
        (None, "5"),
        (None, None),
        (None, None),
        (-(2**63), "é"),
    ]
    records_json = json.dumps([{"id": key, "name": name} for key, name in entries])
    ids, names = (dict(enumerate(column)) for column in zip(*entries))
    write_files(tmp_path, {"category.json": records_json})
    folder = _folder(
        spark, tmp_path, "marketplace", [json.dumps({"id": ids, "name": names})]
    )
    assert_same_rows(read_categories(spark, folder), expected)
    assert_same_rows(read_marketplaces(spark, folder), expected)


def test_missing_files_return_empty_lookups(spark, tmp_path):
    folder = _folder(spark, tmp_path, "settings", ["{}"])
    assert (
        read_categories(spark, folder).isEmpty()
        and read_marketplaces(spark, folder).isEmpty()
    )


def test_empty_lookup_logs_warning(spark, tmp_path, caplog):
    write_files(tmp_path, {"category.json": '[{"id": 1}]'})
    Lookups.in_folder(spark, _folder(spark, tmp_path, "marketplace", ["not JSON"]))
    assert [message.split()[1] for message in caplog.messages] == ["marketplace"]


def test_reads_large_column_oriented_json(spark, tmp_path):
    ids = range(50_000)
    text = json.dumps(
        {"id": {n: n for n in ids}, "name": {n: str(n) for n in reversed(ids)}}
    )
    marketplaces_df = read_marketplaces(
        spark, _folder(spark, tmp_path, "marketplace", [text])
    )
    assert marketplaces_df.filter("cast(id AS string) = marketplace").count() == len(
        ids
    )
