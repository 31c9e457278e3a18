"""Group near-duplicates by SimHash, using an anchor-point covering to find similar fingerprints.

The search follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). The anchors are the codewords of a covering code. Each fingerprint is assigned to
its nearest anchor (build side) and replicated to every anchor within the covering radius plus the
threshold (probe side), so it is compared with each neighbour at that neighbour's nearest anchor.

A code over all 64 bits would need thousands of probes per fingerprint. However, fingerprints that
differ in three bits differ in at most one bit in one of their halves. Each half is therefore
covered separately by the perfect Hamming code of radius one: 67 million anchors, and 16 probes per
half.
"""

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import quoted_columns, named, unique_column_name
from reviewprep.llm.arrays import concat_ranges, batch_slices
from reviewprep.llm.columns import document_key, utf8
from reviewprep.llm.linking import UnionFind, min_per_component
from reviewprep.llm.tiles import group_into_tiles
from reviewprep.operators.joins import content_hash
from reviewprep.scratch import stage

HASH_SEED = 42
MAX_DISTANCE = 17

_WHITESPACE_OR_END = re.compile(rb"\s|\Z")
_SEGMENT_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 19


def fingerprint(text: Column, shingle_length: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text with too few words is a
    single shingle, and a null text or one without words hashes to zero.
    """
    if shingle_length < 1:
        raise ValueError("shingle_length must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        bit_vectors = [_majority_bits(data.as_py(), shingle_length) for data in texts]
        return pa.array(
            np.packbits(np.array(bit_vectors, bool), bitorder="little").view("<i8")
        )

    return simhash(utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest integer id in the connected component. Null and empty texts
    have fingerprint zero and are linked like any other. Rows with a null id are linked too; their
    ``component_id`` is null only if the component has no non-null id. Duplicate rows are preserved,
    and other columns are ignored.
    """
    components = _assign_components(
        documents, shingle_length, max_distance, id_column, text_column
    )
    return components.select(
        F.col("member.doc_id"),
        "fingerprint",
        F.col("least.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then by
    a hash of the whole row, so the result does not depend on input order or partitioning.
    """
    components = _assign_components(
        documents, shingle_length, max_distance, id_column, text_column
    )
    key = document_key(named(id_column), named(text_column))
    join_keys = [unique_column_name(documents, name) for name in key]
    canonical_keys = components.filter(F.col("member") == F.col("least")).select(
        "member.doc", "member.variant"
    )
    row = F.min_by(
        F.struct(quoted_columns(documents.columns)), content_hash(documents)
    ).alias("row")
    distinct = (
        documents.withColumns(dict(zip(join_keys, key.values())))
        .groupBy(join_keys)
        .agg(row)
    )
    return distinct.join(
        canonical_keys.toDF(*join_keys).distinct(), join_keys, "left_semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Return ``(node, root)`` edges with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must have a ``node`` column of distinct longs. Each task processes many anchors,
    and an anchor with more than ``tile_size`` build-side fingerprints is split across several tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    n_blocks = max_distance // 2 + 1
    parity_bits = min(5, int(math.log2(64 // n_blocks + 1)))
    n_cells = max(1, math.ceil(2 * n_blocks * fingerprints.count() / tile_size))
    assignments = _assign_to_anchors(fingerprints, n_blocks, parity_bits)
    assignments = assignments.withColumn(
        "cell", F.pmod(F.xxhash64("anchor"), F.lit(n_cells))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_per_anchor(tile, max_distance)

    tiles = group_into_tiles(
        assignments, ["cell"], "node", tile_size, tile_size << (parity_bits - 1)
    )
    return tiles.applyInArrow(compare_tile, "node long, root long")


def _assign_components(
    documents: DataFrame,
    shingle_length: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each document's key (``member``), ``fingerprint`` and component's min key (``least``)."""
    doc_id = named(id_column)
    text = named(text_column)
    key = [value.alias(name) for name, value in document_key(doc_id, text).items()]
    member = F.struct(*key, doc_id.alias("doc_id")).alias("member")
    members = documents.select(member, fingerprint(text, shingle_length).alias("node"))
    members = stage(members, "fingerprints")
    nodes = stage(
        members.groupBy("node").agg(F.min("member").alias("least")), "distinct-prints"
    )
    components = min_per_component(
        nodes, find_spanning_edges(nodes.select("node"), max_distance)
    )
    groups = (
        nodes.unionByName(components).groupBy("node").agg(F.min("least").alias("least"))
    )
    return members.join(stage(groups, "groups"), "node").withColumnRenamed(
        "node", "fingerprint"
    )


def _majority_bits(text: bytes, shingle_length: int) -> np.ndarray:
    """Return whether each of the 64 bits is set in a majority of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_length):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes)
    return 2 * bit_counts > n_shingles


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one segment at a time to avoid splitting a long text all at once."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        stop = _WHITESPACE_OR_END.search(text, start + _SEGMENT_BYTES).end()
        words = (
            words[max(0, len(words) - length + 1) :] + text[start:stop].lower().split()
        )
        start = stop
        has_shingles = has_shingles or len(words) >= length
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _assign_to_anchors(
    fingerprints: DataFrame, n_blocks: int, parity_bits: int
) -> DataFrame:
    """For each block of a ``node``, emit a build row and a probe row per ``anchor`` within two bits.

    With a block's bits indexed from one, its syndrome is the XOR of the indices of its set bits,
    which is zero for a codeword. Flipping bits i and j therefore gives a codeword if i XOR j equals
    the syndrome, where index zero means no flip.
    """
    block_length = 2**parity_bits - 1
    words = [
        F.shiftright("node", i * block_length).bitwiseAND(2**block_length - 1)
        for i in range(n_blocks)
    ]
    word, syndrome = F.col("word"), F.lit(0)
    for parity_bit in range(parity_bits):
        parity_mask = sum(
            1 << bit for bit in range(block_length) if (bit + 1) >> parity_bit & 1
        )
        syndrome += F.bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    # A ``turn`` of -1 marks the build row; other values are the index of the first bit to flip.
    first_bit = F.col("first")
    second_bit = F.col("second")
    flip_mask = F.expr("(shiftleft(1L, first) ^ shiftleft(1L, second)) >> 1")
    return (
        fingerprints.select("node", F.posexplode(F.array(words)).alias("part", "word"))
        .withColumn("syndrome", syndrome)
        .withColumn("turn", F.explode(F.sequence(F.lit(-1), F.lit(block_length))))
        .withColumn("first", F.greatest("turn", F.lit(0)))
        .withColumn("second", first_bit.bitwiseXOR(F.col("syndrome")))
        .filter((first_bit == 0) | (first_bit < second_bit))
        .select(
            "node",
            (word.bitwiseXOR(flip_mask) * n_blocks + F.col("part")).alias("anchor"),
            (F.col("turn") < 0).alias("is_home"),
        )
    )


def _compare_per_anchor(tile: pa.Table, max_distance: int) -> pa.Table:
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    bits = nodes.view(np.uint64)
    anchor = tile["anchor"].to_numpy()
    is_build = tile["is_home"].to_numpy()
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build)
    build_idx = build_idx[np.argsort(anchor[build_idx])]
    starts = np.searchsorted(anchor[build_idx], anchor[probe_idx])
    counts = np.searchsorted(anchor[build_idx], anchor[probe_idx], "right") - starts
    build_idx = node_indices[build_idx]
    probe_idx = node_indices[probe_idx]
    union_find = UnionFind(len(nodes))
    for batch in batch_slices(counts, _PAIRS_PER_BATCH):
        left = np.repeat(probe_idx[batch], counts[batch])
        right = build_idx[concat_ranges(starts[batch], counts[batch])]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_find.link(left[is_match], right[is_match])
    roots = nodes[union_find.roots]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
