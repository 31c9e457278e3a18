from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    WORD_PATTERN,
    assert_contiguous_packing,
    library_encoder,
    generate_text,
)
from tests.support import arrow_table, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, doc int"
LABEL_SCHEMA = "doc_id long, quality int"


def _write(folder, documents, labels):
    rows = [
        (n, text, None, source, len(text or ""), 1, 2) for n, text, source in documents
    ]
    for name, schema, table_rows in [
        ("documents", SCHEMA, rows),
        ("labels", LABEL_SCHEMA, labels),
    ]:
        pq.write_table(
            arrow_table(StructType.fromDDL(schema), table_rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)}
    # The low-quality documents are synthetic test data.
    low_quality = {
        n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    duplicates = {
        90: clean[0],
        91: clean[1].replace(" ", "\n"),
        92: f"{generate_text(92, 400)}|{clean[2]}",
    }
    documents = [
        (n, text, "ab"[n % 2]) for n, text in (clean | low_quality | duplicates).items()
    ]
    documents += [
        documents[3],
        (None, generate_text(93, 150), None),
        (94, None, "a"),
        (95, "", "a"),
    ]
    documents += [(96, generate_text(96, 6000), "a")]
    labels = [(n, int(n not in low_quality)) for n in [*range(30, 80), 94, 95]]
    tables = _write(tmp_path, documents, labels)

    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == StructType.fromDDL(SCHEMA)
        stage(spark, docs_df, tables).write.parquet(f"{tables}/{name}")
        docs_df = spark.read.parquet(f"{tables}/{name}")
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered} == {*clean, *duplicates, None, 94, 95, 96}
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean, 92, None, 94, 96]
    )
    changed = set(trimmed) - set(deduplicated)
    assert [(row.doc_id, row.text) for row in changed] == [
        (92, f"{generate_text(92, 400)}|")
    ]
    assert all(row.n_chars == len(row.text or "") for row in trimmed)
    word_counts = [
        sum(len(WORD_PATTERN.findall(row.text or "")) for row in rows)
        for rows in (trimmed, mixed)
    ]
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 3200
    encode = library_encoder("word_bpe_49k.json")
    assert sum(row.length for row in packed) == sum(
        len(encode(r.text or "")) + 1 for r in mixed
    )
    assert all(len(row.ids) == 4 * row.length for row in packed)
    assert_contiguous_packing(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert collect_tuples(corpus_pipeline.run(spark, _write(tmp_path, [], []))) == []
