"""A blocked Bloom filter, built and probed with built-in functions only."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import unique_column_name

_WORDS_PER_BLOCK = 8
_MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each of the eight words of one block.

    The bitset is capped at 32 MiB, so the table is safe to broadcast. Beyond about 20 million keys
    the false positive rate increases, but there are never false negatives.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, bits_per_key: float = 12
    ) -> "BlockedBloomFilter":
        required_blocks = math.ceil(df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK))
        n_blocks = min(max(required_blocks, 1), _MAX_BLOCKS)
        key_hash = F.xxhash64(key)
        words = F.array([F.bit_or(mask) for mask in _bit_masks(key_hash)]).alias(
            "words"
        )
        return cls(
            df.groupBy(_block_index(key_hash, n_blocks).alias("block")).agg(words),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add a column that is true if the key may be present and false if definitely absent."""
        hash_col, block_col, words_col = (
            unique_column_name(df, name) for name in ("hash", "block", "words")
        )
        joined_df = (
            df.withColumn(hash_col, F.xxhash64(key))
            .withColumn(block_col, _block_index(F.col(hash_col), self.n_blocks))
            .join(
                F.broadcast(self.blocks.toDF(block_col, words_col)), block_col, "left"
            )
        )
        masks = _bit_masks(F.col(hash_col))
        is_set = [
            F.col(words_col)[i].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        ]
        is_match = F.coalesce(reduce(and_, is_set), F.lit(False))
        return joined_df.withColumn(output_column, is_match).drop(
            hash_col, block_col, words_col
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose key may be present and rows whose key is definitely absent."""
        match_col = unique_column_name(df, "passes")
        probed_df = self.probe(df, key, match_col)
        return probed_df.filter(F.col(match_col)).drop(match_col), probed_df.filter(
            ~F.col(match_col)
        ).drop(match_col)


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(n_blocks))


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask per word, each positioned by the next six bits of the hash."""
    shifts = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))
        for n in shifts
    ]
