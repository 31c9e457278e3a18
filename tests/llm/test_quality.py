import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewprep.llm import byte_network, queries, recipe
from reviewprep.llm.byte_network import CHUNK_LENGTH, FILTER_WIDTH, ByteNetwork
from reviewprep.llm.quality import QualityModel, fit_quality_model
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import data_dir, frame, read_rows, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def _generate_low_quality_text(seed, n_words):
    """Generate text that is deliberately corrupted with symbols."""
    return generate_text(seed, n_words).replace(" ", "$$$ ")


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _score_texts(spark, model, texts):
    documents = frame(
        spark, f"{DOCUMENT_SCHEMA}, score int", [(n, t, 7) for n, t in enumerate(texts)]
    )
    return [
        s
        for _, s in sorted(
            collect_tuples(documents.select("doc_id", model.score(F.col("text"))))
        )
    ]


@pytest.mark.parametrize("length", [0, 1, 131, 132, 133, 260, 261, 1000])
def test_chunks_cover_every_sliding_window(length):
    _, starts = byte_network.chunk_starts(np.array([length]))
    window_starts = {
        start + n for start in starts for n in range(CHUNK_LENGTH - FILTER_WIDTH + 1)
    }
    assert window_starts >= set(range(max(1, length - FILTER_WIDTH + 1)))


def test_recently_repeated_bytes_are_encoded_as_distinct_symbols():
    data = np.frombuffer(b"abcd abcd!", np.uint8)
    (chunk,) = byte_network.read_chunks(data, np.array([0]), np.array([len(data)]))
    assert (chunk[:10] - data).tolist() == [0] * 5 + [byte_network.ECHO] + [0] * 4
    assert set(chunk[10:]) == {byte_network.PADDING}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in ByteNetwork.untrained(0.5, rng)]
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    chunks = rng.integers(0, 256, (4, CHUNK_LENGTH))
    labels = np.array([0, 1, 1, 0])

    def loss(weights):
        scores = 1 / (1 + np.exp(-weights.votes(chunks)))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradient(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_model_fits_edge_cases_scores_full_texts_and_round_trips(spark, tmp_path):
    rows = [
        (n, generate_text(n, 80) if n % 2 else _generate_low_quality_text(n, 80))
        for n in range(60)
    ]
    rows += [
        rows[1],
        (60, None),
        (61, ""),
        (None, "no id"),
        (63, generate_text(63, 50_000)),
    ]
    labels = [(n, n % 2) for n in range(70)] + [(None, 1), (3, None), (5, 7), (60, 1)]
    model = fit_quality_model(
        frame(spark, DOCUMENT_SCHEMA, rows),
        frame(spark, LABEL_SCHEMA, labels),
        steps=80,
    )
    assert model.n_examples == 63
    clean_text = generate_text(100, 20_000)
    noisy_text = _generate_low_quality_text(101, 100_000)
    texts = [None, "", clean_text, noisy_text, clean_text + noisy_text]
    null_score, empty_score, clean_score, noisy_score, noisy_suffix_score = scores = (
        _score_texts(spark, model, texts)
    )
    assert 0 <= null_score == pytest.approx(empty_score) and empty_score <= 1
    assert clean_score > 0.9 and noisy_score < 0.1 and noisy_suffix_score < 0.3
    model.save(spark, str(tmp_path / "model"))
    assert (
        _score_texts(spark, QualityModel.load(spark, str(tmp_path / "model")), texts)
        == scores
    )
    assert _score_texts(spark, model, []) == []


def test_sample_size_is_capped_and_single_class_produces_constant_score(spark):
    documents = frame(
        spark, DOCUMENT_SCHEMA, [(n % 20, generate_text(n, 30)) for n in range(60)]
    )
    labels = frame(spark, LABEL_SCHEMA, [(n, 1) for n in range(20)])
    model = fit_quality_model(documents, labels, max_documents=8)
    assert model.n_examples == 8
    assert _score_texts(spark, model, ["a", None]) == pytest.approx([0.9, 0.9])
    assert _score_texts(
        spark, fit_quality_model(documents.limit(0), labels), ["a"]
    ) == [0.5]


def test_query_is_accurate_on_held_out_documents(spark):
    tables = data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(tables, "labels")}
    rows = queries.quality_scores(spark, tables).collect()
    assert len(rows) == len(read_rows(tables, "documents"))
    assert all(row.held_out == _is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    tables = data_dir("sf0.001")
    labels = read_rows(tables, "labels")
    flipped_labels = [
        row | {"quality": row["quality"] ^ _is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    documents = recipe.read_corpus_table(spark, tables, "documents")
    baseline_model = recipe.train_quality_model(documents, tables)
    flipped_model = recipe.train_quality_model(documents.repartition(3), str(tmp_path))
    assert all(map(np.array_equal, baseline_model.network, flipped_model.network))
