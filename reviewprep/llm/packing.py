"""Split documents into pieces that fit a training sequence, and bin-pack the pieces.

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards, and each
task packs one shard by linear grouping (see ``linear_grouping``). All shards have nearly the same
length distribution, so packing them independently loses little efficiency.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewprep.functions.names import named, unique_column_name
from reviewprep.llm.arrays import to_byte_buffer
from reviewprep.llm.encoders import Vocabulary
from reviewprep.llm.linear_grouping import assign_bins
from reviewprep.llm.token_counts import Chunking, to_valid_utf8
from reviewprep.scratch import stage

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 1 << 21


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunking: Chunking = Chunking(length=262_144),
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized, terminated with ``eos_token_id`` and split every ``capacity``
    tokens. ``start`` is the piece's token offset in the document, and ``ids`` holds its token ids
    as little-endian 32-bit integers.

    A null or empty text produces one piece containing only ``eos_token_id``. Each row is a separate
    document, even if its integer id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_encoder = vocabulary.share(documents.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        eos = np.array([eos_token_id])
        pieces = (
            (doc_id, piece_index, piece_index * capacity, len(ids) // 4, ids)
            for batch in batches
            for doc_id, chunks in zip(
                batch[0].to_pylist(), chunking.encode(encoder, batch[1])
            )
            for piece_index, ids in enumerate(
                _rechunk_ids(chain(chunks, [eos]), capacity)
            )
        )
        while rows := list(islice(pieces, max(1, _TOKENS_PER_BATCH // capacity))):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PIECES_SCHEMA))
            )

    texts = documents.select(
        named(id_column).cast("long"), to_valid_utf8(named(text_column))
    )
    return texts.toDF("doc_id", "text").mapInArrow(
        tokenize_and_split, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length_column: str = "length",
    groups: int = 48,
    shard_size: int = 32_768,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences from 0 without gaps.

    No sequence exceeds ``capacity``. Large pieces are rounded to at most ``groups`` sizes, and each
    task packs about ``shard_size`` pieces using only their lengths. The other columns are shuffled
    once to join with the assignments, so drop the token ids first if only the placement is needed.

    Duplicate rows are placed separately. A piece whose length is null, negative or above
    ``capacity`` gets nulls. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    row_id_col = unique_column_name(pieces, "serial")
    # Row ids distinguish exact duplicates. Staging keeps them stable across task retries.
    pieces = pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    num_shards = max(1, math.ceil(pieces.count() / shard_size))
    length = named(length_column)
    lengths = (
        pieces.where(length.between(0, capacity))
        .select(
            row_id_col,
            length.cast("long"),
            F.pmod(F.xxhash64(row_id_col), F.lit(num_shards)),
        )
        .toDF("serial", "length", "shard")
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("serial")
        bins, offsets = assign_bins(rows["length"].to_numpy(), capacity, groups)
        seq_ids = bins * num_shards + rows["shard"].to_numpy()
        return pa.table(
            {row_id_col: rows["serial"], "sequence_id": seq_ids, "offset": offsets}
        )

    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, f"{row_id_col} long, sequence_id long, offset long"
    )
    return pieces.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row of ``input_ids`` per ``sequence_id``.

    ``doc_ids`` and ``lengths`` list the pieces in order, for building attention masks. Unassigned
    pieces are dropped.
    """

    @F.arrow_udf("array<int>")
    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(pieces.values)
        return pa.ListArray.from_arrays(
            offsets[pieces.offsets.to_numpy()] // 4, data.view("<i4")
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        concat_token_ids("pieces.ids").alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _rechunk_ids(chunks: Iterable[np.ndarray], capacity: int) -> Iterator[bytes]:
    """Rechunk token id arrays into byte strings of ``capacity`` ids; the last may be shorter."""
    buffer, piece_bytes = b"", 4 * capacity
    for chunk in chunks:
        buffer += chunk.astype("<u4").tobytes()
        aligned_end = len(buffer) - len(buffer) % piece_bytes
        yield from (
            buffer[i : i + piece_bytes] for i in range(0, aligned_end, piece_bytes)
        )
        buffer = buffer[aligned_end:]
    if buffer:
        yield buffer
