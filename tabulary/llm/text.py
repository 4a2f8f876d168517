"""Words of whole text batches as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  Two words are taken to be equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text hashed at once; bounds the working memory (about 50 bytes per byte of text).
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IDENTITY = np.arange(256, dtype=np.uint8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _FINAL
    return h ^ (h >> np.uint64(29))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, never zero."""
    return _BYTE_VALUE[data]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd multiplier, modulo 2**64."""
    out = np.full(n, _MULTIPLIER, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def segment_hash(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[starts[i]:starts[i + 1]]``, sensitive to order.

    ``starts`` is increasing; a zero value adds nothing, so runs may end in zeros.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) - np.repeat(starts, lengths) if starts[0] == 0 else \
        np.concatenate([np.zeros(starts[0], np.int64), np.arange(starts[0], len(values)) - np.repeat(starts, lengths)])
    return mix(np.add.reduceat(values * powers(int(lengths.max()))[place], starts))


@dataclass
class Chunk:
    """Some documents of a batch: their bytes end to end and their words."""

    first: int              # number of the first document within the batch
    data: np.ndarray        # uint8
    bounds: np.ndarray      # document i covers data[bounds[i]:bounds[i + 1]]
    in_word: np.ndarray     # bool per byte
    starts: np.ndarray      # first byte of each word
    words: np.ndarray       # hash of each word
    word_bounds: np.ndarray  # document i has words[word_bounds[i]:word_bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def document_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def words_as(self, fold: np.ndarray) -> np.ndarray:
        """Hashes of the words after ``fold`` has mapped each byte."""
        values = _BYTE_VALUE[fold[self.data]]
        values[~self.in_word] = 0
        return segment_hash(values, self.starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and hash of each line; lines end at a newline or with their document."""
        breaks = self.data == 10
        starts = np.union1d(self.bounds[:-1], np.flatnonzero(breaks) + 1)
        starts = starts[starts < len(self.data)]
        values = _BYTE_VALUE[self.data]
        values[breaks] = 0
        return starts, segment_hash(values, starts)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null text is empty."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def chunks(texts: pa.Array, fold: np.ndarray = IDENTITY, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a batch into runs of whole documents and hash their words.

    ``fold`` maps each byte before hashing (``LOWER`` folds A-Z).  A document
    longer than ``chunk_bytes`` is a chunk of its own.
    """
    offsets, data = text_buffers(texts)
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        end = min(max(end, first + 1), len(offsets) - 1)
        part = data[offsets[first]:offsets[end]]
        bounds = offsets[first:end + 1] - offsets[first]
        in_word = ~IS_SPACE[part]
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = in_word[heads]
        starts = np.flatnonzero(begins)
        values = _BYTE_VALUE[fold[part]]
        values[~in_word] = 0
        yield Chunk(first, part, bounds, in_word, starts, segment_hash(values, starts), np.searchsorted(starts, bounds))
        first = end


def windows(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` words that lies in one document."""
    n = len(chunk.words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * _MULTIPLIER + chunk.words[k:k + n]
    document = chunk.document_of_words()
    whole = np.flatnonzero(document[:n] == document[size - 1:])
    return mix(h[whole]), whole


def repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def within(keys: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Keys that are equal only if the given keys and their documents are."""
    return mix(keys + document.astype(np.uint64) * _FINAL)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; a null text has none."""
    offsets, data = text_buffers(texts)
    out = np.zeros(len(offsets) - 1, np.int64)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        in_word = ~IS_SPACE[data[start:end]]
        out[i] = np.count_nonzero(in_word[1:] & ~in_word[:-1]) + in_word[:1].sum()
    return out
