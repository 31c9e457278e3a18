"""A common interface for ``tokenizers`` files (.json) and SentencePiece models (.model).

No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens in the input text
follow the underlying library's default behavior.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

_IDS = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 1_500_000
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Normalizers that never operate across whitespace, and pre-tokenizers that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class Tokens(NamedTuple):
    """Token ``ids``, their character offsets (``starts``) and unit start indices (``units``).

    A unit is a span of text that the model encodes independently of the surrounding text.
    """

    ids: np.ndarray
    starts: np.ndarray
    units: np.ndarray


class JsonEncoder:
    """Encoder for a ``tokenizers`` file. Caches ids per word if words are encoded independently."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(content)
        self.longest_special = max(
            (len(t["content"]) for t in settings["added_tokens"]), default=0
        )
        self.is_wordwise = _encodes_words_independently(settings)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.is_wordwise:
            return pa.array(
                [self._encoding(text).ids for text in texts.to_pylist()], _IDS
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def encode_range(self, text: str, start: int, stop: int) -> Tokens:
        encoding = self._encoding(text[start:stop])
        starts = np.array([offset for offset, _ in encoding.offsets], np.int64) + start
        unit_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        return Tokens(np.array(encoding.ids, np.int32), starts, unit_starts)

    def _encoding(self, text: str) -> tokenizers.Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            oldest = slice(_REMEMBERED_WORDS // 2)
            self._words, self._word_ids = self._words[oldest], self._word_ids[oldest]
        hits = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode a batch of words in one call, then map the tokens back to words by offset."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        tokens = self.encode_range(text, 0, len(text))
        word_offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        return pa.ListArray.from_arrays(
            np.searchsorted(tokens.starts, word_offsets), tokens.ids
        )


class PieceEncoder:
    """SentencePiece encoder. Assumes pieces do not cross word boundaries, which is the default."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self.longest_special = max(map(len, pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array([self._model.encode(text) for text in texts.to_pylist()], _IDS)

    def encode_range(self, text: str, start: int, stop: int) -> Tokens:
        encoding = self._model.encode(text[start:stop], out_type="offset_mapping")
        starts = (
            np.array([offset for offset, _ in encoding["offsets"]], np.int64) + start
        )
        has_space_prefix = [
            int(piece.startswith(_SPACE_MARK)) for piece in encoding["pieces"]
        ]
        unit_starts = np.flatnonzero(np.diff(has_space_prefix, prepend=0) > 0)
        return Tokens(np.array(encoding["ids"], np.int32), starts, unit_starts)


Encoder = JsonEncoder | PieceEncoder


@dataclass(frozen=True)
class Vocabulary:
    """The raw bytes of a tokenizer file (a few megabytes), which jobs broadcast to their tasks."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str, base_dir: str | None = None) -> "Vocabulary":
        """Read a tokenizer file. Relative paths use ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
        file = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{file} is neither a .json tokenizer nor a SentencePiece .model"
            )
        return cls(file.suffix, file.read_bytes())

    def open(self) -> Encoder:
        return (
            JsonEncoder(self.content)
            if self.suffix == ".json"
            else PieceEncoder(self.content)
        )

    def share(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return a function that tasks call to get an encoder.

        The encoder is created once per worker, so its word cache is reused across tasks.
        """
        broadcast = spark.sparkContext.broadcast({"content": self.content})
        suffix = self.suffix

        def get_worker_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Vocabulary(
                    suffix, broadcast.value["content"]
                ).open()
            return broadcast.value["encoder"]

        return get_worker_encoder


def _encodes_words_independently(settings: dict) -> bool:
    """Check whether encoding word by word is guaranteed to match encoding the full text."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            settings[section].get(list_key, [settings[section]])
            if settings[section]
            else []
        )

    pre_tokenizer, *other_pre_tokenizers = get_steps(
        "pre_tokenizer", "pretokenizers"
    ) or [None]
    special_tokens = [token["content"] for token in settings["added_tokens"]]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and pre_tokenizer in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
        and all(token.split() == [token] for token in special_tokens)
        and not settings["model"].get("dropout")
    )
