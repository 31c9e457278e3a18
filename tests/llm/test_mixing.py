from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewprep.llm import queries
from reviewprep.llm.mixing import listed_weights, plan_mix, cyclic_weights
from tests.llm.support import WORD_PATTERN
from tests.support import (
    assert_same_rows,
    data_dir,
    frame,
    physical_plan,
    read_rows,
    collect_tuples,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def _expected_target_sizes(sizes):
    """Allocate 150% of the corpus size across sources using cyclic weights 3, 1, 2.

    Cap each target at twice its source's size and redistribute the excess until all targets fit.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [name for name in weights if scale * weights[name] > 2 * sizes[name]]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def _assert_mix_matches_targets(report, rows):
    sizes = Counter()
    max_doc_sizes = defaultdict(int)
    sampled_sizes = Counter()
    expected = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), source)
        for doc_id, text, source in rows
    ]
    for _, size, source in expected:
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = _expected_target_sizes(sizes)
    actual = report.collect()
    assert_same_rows([(row.doc_id, row.size, row.source) for row in actual], expected)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 0.5
        for name in sizes
    )


def test_edge_case_sources_reach_capped_targets(spark, either_join):
    sources = ["hot"] * 20 + [
        "",
        "Z",
        "a",
        "a",
        "é",
        "\uffee",
        "\U0001f600",
        None,
        None,
        None,
    ]
    rows = [(n, "w\xa0x\t" * (n % 11), sources[n % len(sources)]) for n in range(9000)]
    rows += [(None, " \x0b\x0cno\x1c\x85id\x0bhere\r\n", "a"), (1, None, "mute")]
    rows += [(2, "word " * 200_000, "long")]
    mix = plan_mix(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), cyclic_weights([3, 1, 2]), [1.5], 2
    )
    _assert_mix_matches_targets(mix.report(), rows)


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 4 = 0, 'b', 'a') AS source",
        "1 + id % 3 AS tokens",
    )

    def collect_report(n_partitions):
        weights = listed_weights({"a": 1, "b": 1})
        repartitioned_df = documents.repartition(n_partitions)
        mix = plan_mix(
            repartitioned_df, weights, [0.1, 0.3, 1.2], 3, size_column="tokens"
        )
        return sorted(
            collect_tuples(mix.report().select("doc_id", "share", "copies", "taken"))
        )

    rows = collect_report(2)
    assert rows == collect_report(7)
    assert all(
        a[2] <= b[2] <= c[2] for a, b, c in zip(rows[::3], rows[1::3], rows[2::3])
    )
    totals = [sum(row[3] for row in rows[n::3]) for n in range(3)]
    assert totals == pytest.approx([4000, 12_000, 48_000], abs=5)


def test_take_upsamples_rows_and_preserves_columns_with_conflicting_names(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c d e f", None),
        (3, "g h i j", "unlisted"),
    ]
    schema = f"{SOURCE_DOCUMENT_SCHEMA}, origin int, threshold int, copy int"
    documents = frame(spark, schema, [(*row, 1, 2, 3) for row in rows])
    sampled_df = plan_mix(documents, listed_weights({"x": 1, None: 2}), [1.0], 2).take(
        documents
    )
    assert sampled_df.columns == documents.columns
    assert_same_rows(sampled_df, [(*rows[n], 1, 2, 3) for n in (0, 1, 2, 2)])
    assert "Sort" not in physical_plan(
        sampled_df
    ) and "hashpartitioning" not in physical_plan(sampled_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    documents = frame(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    mix = plan_mix(documents, F.lit(1))
    assert collect_tuples(mix.report().select("target", "taken")) == [(0.0, 0)] * len(
        rows
    )
    assert mix.take(documents).count() == 0


def test_query_meets_targets_without_python_udfs(spark):
    tables = data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(tables, "documents")
    ]
    report = queries.mixed_sources(spark, tables)
    _assert_mix_matches_targets(report, rows)
    assert "Python" not in physical_plan(report)
