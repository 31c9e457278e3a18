"""Train a document quality classifier from labels, and score a corpus with it.

The model (see ``byte_network``) is trained on a bounded sample and uses only the raw text bytes.
Scoring reads every byte of every document and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.llm.arrays import to_byte_buffer
from reviewprep.llm.byte_network import (
    CHUNK_LENGTH,
    ByteNetwork,
    chunk_starts,
    read_chunks,
    train,
)
from reviewprep.llm.columns import utf8
from reviewprep.storage import escape_glob_path

_WEIGHTS_SCHEMA = "name string, shape array<int>, weights array<float>, n_examples int"


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, applied as a column expression to avoid column name collisions."""

    network: ByteNetwork
    n_examples: int

    @property
    def is_trained(self) -> bool:
        """Whether the training labels varied. If not, all texts get the same score."""
        return bool(self.network.output.any())

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null and empty texts are scored as all padding."""
        network = self.network

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(network.score(*to_byte_buffer(texts)))

        # Mark the UDF nondeterministic so that a filter on the score does not run inference twice.
        return quality_score.asNondeterministic()(utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a small Parquet table at ``path``, which must not exist yet."""
        params = self.network._asdict().items()
        rows = [
            (name, w.shape, w.ravel().tolist(), self.n_examples) for name, w in params
        ]
        spark.createDataFrame(rows, _WEIGHTS_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        rows = (
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(escape_glob_path(path)).collect()
        )
        params = {row.name: np.float32(row.weights).reshape(row.shape) for row in rows}
        return cls(ByteNetwork(**params), rows[0].n_examples)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_documents: int = 8192,
    max_chunks: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``.

    Samples up to ``max_documents`` documents by id hash, and up to ``max_chunks`` evenly spaced
    chunks from each. With the defaults, the sample is at most 35 MB. The sample does not depend on
    partitioning.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels are averaged. Null
    texts are treated as empty, and rows are deduplicated. If the labels do not vary, all texts get
    the same score, which is 0.5 when there are no labels. Other columns are ignored.
    """

    @F.arrow_udf("binary")
    def sample_chunks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sample_chunks(text.as_py(), max_chunks) for text in texts], pa.binary()
        )

    label = named(label_column).cast("double")
    texts = documents.select(named(id_column), utf8(named(text_column))).toDF(
        "id", "text"
    )
    targets = (
        labels.filter(label.isin(0, 1))
        .select(named(id_column), label)
        .toDF("id", "label")
    )
    targets = targets.groupBy("id").agg(F.avg("label").alias("label"))
    id_hash = F.xxhash64(F.lit(seed), "id")
    selected = (
        targets.join(texts.select("id").distinct(), "id")
        .orderBy(id_hash)
        .limit(max_documents)
    )
    sample = (
        texts.join(F.broadcast(selected), "id")
        .select("id", "label", sample_chunks_udf("text").alias("chunks"))
        .distinct()
        .orderBy(id_hash, "chunks")
        .limit(max_documents)
        .toArrow()
    )
    data, offsets = to_byte_buffer(sample["chunks"].combine_chunks())
    chunks = data.view(np.int16).reshape(-1, CHUNK_LENGTH)
    counts = np.diff(offsets) // (CHUNK_LENGTH * chunks.itemsize)
    return QualityModel(
        train(chunks, counts, sample["label"].to_numpy(), steps, seed), len(sample)
    )


def _sample_chunks(text: bytes, max_chunks: int) -> bytes:
    _, starts = chunk_starts(np.array([len(text)]))
    starts = starts[
        np.linspace(0, len(starts) - 1, min(len(starts), max_chunks), dtype=int)
    ]
    ends = np.full(len(starts), len(text))
    return read_chunks(np.frombuffer(text, np.uint8), starts, ends).tobytes()
