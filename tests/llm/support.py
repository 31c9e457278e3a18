"""Synthetic test corpora and reference implementations of the corpus operators."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random synthetic words. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta vé ön thi pre qu dor el an ing tion".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_encoder(name: str):
    """Return a function that encodes a full text with the tokenizer's native library."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def repeated_ranges(
    texts: Iterable[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows seen earlier in corpus order."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                covered[start : start + length] = b"x" * length
            seen.add(window)
        result.append([run.span() for run in re.finditer(b"x+", covered)])
    return result


def simhash(text: str | None, length: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - length + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + length]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_connected_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum id in each row's connected component. ``edges`` are row index pairs."""
    neighbours, min_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in min_ids:
                min_ids[row] = ids[root]
                stack += neighbours[row]
    return [min_ids[row] for row in range(len(ids))]


def assert_contiguous_packing(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence id, offset, length) pieces are contiguous and fit within ``capacity``.

    Return the number of sequences.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
