"""A small byte-level convolutional network for scoring text.

Each text is split into overlapping chunks. Every chunk goes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The logits are averaged into
one probability per text, so every part of the text contributes and length alone does not affect
the score.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reviewprep.llm.arrays import concat_ranges

FILTER_WIDTH = 5
CHUNK_STRIDE = 128
# Adjacent chunks overlap just enough for the convolution to cover every position in a text.
CHUNK_LENGTH = CHUNK_STRIDE + FILTER_WIDTH - 1

# A narrow filter cannot detect repetition, so each byte has a second token id (byte + ECHO), used
# when the 4-gram starting at that byte also occurred shortly before.
ECHO, PADDING = 256, 512
_MAX_REPEAT_DISTANCE = 32

_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_PER_READ, _CHUNKS_AT_ONCE = 384, 24
_TEXTS_PER_STEP = 32
_CHUNKS_PER_STEP = 4
_SHORTENED_TEXTS = 4
_LEARNING_RATE = 0.02


def chunk_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting byte offset of every chunk.

    The last chunk is shifted back to align with the end of its text. An empty text has one chunk.
    """
    last_starts = np.maximum(lengths - CHUNK_LENGTH, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx = np.repeat(np.arange(len(lengths)), counts)
    return text_idx, np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_starts[text_idx]
    )


def read_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return one row of token ids per start offset, padded past the end of its text."""
    positions = starts + np.arange(CHUNK_LENGTH)[:, None]
    in_bounds = positions < ends
    buffer = np.zeros((CHUNK_LENGTH + 3, len(starts)), np.uint32)
    buffer[:CHUNK_LENGTH][in_bounds] = data[positions[in_bounds]]
    ngrams = buffer[:-3] | buffer[1:-2] << 8 | buffer[2:-1] << 16 | buffer[3:] << 24
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in range(1, _MAX_REPEAT_DISTANCE + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    return (
        np.where(in_bounds, buffer[:-3] + ECHO * is_repeat, PADDING).astype(np.int16).T
    )


class ByteNetwork(NamedTuple):
    """Network weights, about 6,000 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, probability: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts the same ``probability`` for every text."""
        fan_in = FILTER_WIDTH * _EMBEDDING_SIZE
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS))
        weights = (
            rng.normal(0, 0.3, (PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            # Max-pooled activations are all positive, so center the weights to avoid dead ReLUs.
            hidden - hidden.mean(axis=0),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.log([probability / (1 - probability)]),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict a probability for each text in ``data``, delimited by ``offsets``."""
        text_idx, starts = chunk_starts(np.diff(offsets))
        starts = starts + offsets[text_idx]
        ends = offsets[text_idx + 1]
        logits = np.zeros(len(text_idx))
        for batch_start in range(0, len(text_idx), _CHUNKS_PER_READ):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_READ)
            logits[batch] = self.votes(read_chunks(data, starts[batch], ends[batch]))
        return _sigmoid(np.bincount(text_idx, logits) / np.bincount(text_idx))

    def votes(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the logit of each chunk, convolving in small batches to fit the CPU cache."""
        batches = np.split(chunks, range(_CHUNKS_AT_ONCE, len(chunks), _CHUNKS_AT_ONCE))
        pooled = np.concatenate([self._respond(batch).max(axis=0) for batch in batches])
        return self._judge(pooled) @ self.output + self.output_bias

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss.

        ``chunks`` must contain the same number of consecutive rows for each label.
        """
        chunks_per_text = len(chunks) // len(labels)
        row_idx = np.arange(len(chunks))[:, None]
        feature_maps = self._respond(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = feature_maps.argmax(axis=0)
        hidden = self._judge(pooled)
        logits = (hidden @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        d_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        token_ids = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            row_idx, max_positions
        ]
        windows = self.embedding[token_ids].reshape(len(chunks), _FILTERS, -1)
        d_tokens = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = [
            np.bincount(token_ids.ravel(), grad, PADDING + 1) for grad in d_tokens.T
        ]
        return ByteNetwork(
            np.stack(d_embedding, axis=1),
            np.einsum("cfw,cf->wf", windows, d_pooled),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _respond(self, chunks: np.ndarray) -> np.ndarray:
        """Embed and convolve the chunks. The result has shape (position, chunk, filter)."""
        windows = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_WIDTH, axis=0), axis=0
        )
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(CHUNK_STRIDE, len(chunks), _FILTERS)

    def _judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(
    chunks: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam. ``chunks`` contains ``chunk_counts[n]`` consecutive rows for text n.

    Each step samples a mini-batch of texts and a few chunks from each. Some are randomly truncated
    so the network does not mistake the padding of short texts for repetitive, low-quality content.
    With fewer than two classes, training is skipped and the network predicts the smoothed positive
    rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained((labels.sum() + 1) / (len(labels) + 2), rng)
    if len(np.unique(labels)) < 2:
        return network
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_text_idx = np.repeat(text_idx, _CHUNKS_PER_STEP)
        batch = chunks[
            chunk_offsets[chunk_text_idx] + rng.integers(chunk_counts[chunk_text_idx])
        ]
        for row in range(0, _SHORTENED_TEXTS * _CHUNKS_PER_STEP, _CHUNKS_PER_STEP):
            batch[row : row + _CHUNKS_PER_STEP, rng.integers(CHUNK_LENGTH) :] = PADDING
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        grads = network.gradient(batch, labels[text_idx])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
