"""Tokenize documents of any length in bounded memory by merging overlapping chunks.

A tokenizer needs over a hundred bytes per character, so long texts are encoded in overlapping
chunks. Tokens near a chunk boundary may be wrong, because the boundary can split a word, a
combining sequence or a special token. However, a tokenizer finds pre-tokens from left to right and
encodes each independently. Once two chunks start a pre-token at the same character, far enough from
both boundaries, they are aligned and the later chunk continues exactly as the full text would. If
an overlap has no such merge point it is doubled, up to the end of the text if necessary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.llm.arrays import batch_slices
from reviewprep.llm.encoders import Encoder, Tokens, Vocabulary

_CHARACTERS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Chunking:
    """Splits texts longer than ``length`` characters into chunks that overlap by ``overlap``."""

    length: int = 16_384
    overlap: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.overlap < self.length:
            raise ValueError("The overlap must be positive and shorter than a chunk")

    def encode(
        self, encoder: Encoder, texts: pa.Array
    ) -> Iterator[Iterator[np.ndarray]]:
        """Yield each text's token ids as one or more consecutive arrays."""
        lengths = pc.utf8_length(texts).to_numpy()
        for batch in batch_slices(lengths, _CHARACTERS_PER_BATCH):
            is_short = lengths[batch] <= self.length
            short_encodings = iter(encoder.encode(texts[batch].filter(is_short)))
            for row, fits_in_chunk in enumerate(is_short, batch.start):
                if fits_in_chunk:
                    yield iter([next(short_encodings).values.to_numpy()])
                else:
                    yield self.splice(encoder, texts[row].as_py())

    def splice(self, encoder: Encoder, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids of the full text in segments split at the chunk merge points."""
        start = 0
        stop = self.length
        token_offset = 0
        overlap = self.overlap
        left = encoder.encode_range(text, start, stop)
        margin = encoder.longest_special
        while stop < len(text):
            next_start = stop - overlap
            next_stop = stop + self.length - self.overlap
            right = encoder.encode_range(text, next_start, next_stop)
            merge_point = _find_merge_point(
                left, right, token_offset, next_start + margin, stop - margin
            )
            if merge_point is None:
                stop, overlap = stop + overlap, 2 * overlap
                left = encoder.encode_range(text, start, stop)
            else:
                yield left.ids[token_offset : merge_point[0]]
                left, token_offset = right, merge_point[1]
                start = next_start
                stop = next_stop
                overlap = self.overlap
        yield left.ids[token_offset:]


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    output_column: str = "n_tokens",
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Add a column with the token count of each full text, without a shuffle.

    Null and empty texts have zero tokens, and invalid UTF-8 bytes count as replacement characters.
    All rows and columns are preserved, but an existing ``output_column`` is overwritten.
    """
    get_encoder = vocabulary.share(documents.sparkSession)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                sum(map(len, parts)) for parts in chunking.encode(get_encoder(), texts)
            ]
            yield pa.array(counts, pa.int64())

    return documents.withColumn(
        output_column, token_count(to_valid_utf8(named(text_column)))
    )


def to_valid_utf8(text: Column) -> Column:
    """Sanitize text for the tokenizer: convert nulls to empty strings and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _find_merge_point(
    left: Tokens, right: Tokens, token_offset: int, low: int, high: int
) -> tuple[int, int] | None:
    """Return each chunk's token index of a stable pre-token between characters ``low`` and ``high``.

    A chunk boundary can change the pre-token it splits and, through lookahead or Unicode
    composition, the preceding one. The chunks must therefore have matching ids and offsets for one
    pre-token before the merge point and two after it.
    """
    pretokens = left.units[left.units >= token_offset]
    starts, left_idx, right_idx = np.intersect1d(
        left.starts[pretokens], right.starts[right.units], return_indices=True
    )
    in_range = (low < starts) & (starts < high)
    left_pretokens = pretokens[left_idx[in_range]]
    right_pretokens = right.units[right_idx[in_range]]
    for i in range(len(left_pretokens) - 3):
        left_slice = slice(left_pretokens[i], left_pretokens[i + 3])
        right_slice = slice(right_pretokens[i], right_pretokens[i + 3])
        same_ids = np.array_equal(left.ids[left_slice], right.ids[right_slice])
        if same_ids and np.array_equal(
            left.starts[left_slice], right.starts[right_slice]
        ):
            return left_pretokens[i + 1], right_pretokens[i + 1]
    return None
