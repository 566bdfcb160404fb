"""Splitting columns of text into words, a batch at a time.

Texts stay in Arrow buffers: letters are mapped byte by byte in one pass, words
are split by Arrow, and every distinct word of a chunk is handled once. Chunks
are bounded in bytes, so very long texts don't raise a task's memory beyond one
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Lower-cases A-Z and leaves every other byte; words end at ASCII white space.
SPACED = _LOWER
#: Lower-cases A-Z; every other ASCII byte that is no digit or letter ends a word.
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
#: Keeps ASCII letters, lower-cased, and all non-ASCII characters.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in _LOWER)


@dataclass
class Words:
    """The words of consecutive texts.

    ``codes`` holds each word's index in ``vocabulary``; text ``i`` has
    ``codes[starts[i]:starts[i + 1]]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value or row of values per word; 0 for a text without words."""
        total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def split_words(texts: pa.Array, table: bytes = SPACED) -> Words:
    """Words of each text after mapping its UTF-8 bytes by ``table``; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    mapped = bytes(data[int(offsets[0]) : int(offsets[-1])]).translate(table) if data else b""
    clean = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(mapped)]
    ).view(pa.large_string())
    lists = pc.ascii_split_whitespace(clean)
    words = lists.flatten()
    some = np.asarray(pc.binary_length(words)) > 0
    kept = np.concatenate([[0], np.cumsum(some)])
    bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    encoded = words.filter(pa.array(some)).dictionary_encode()
    return Words(np.asarray(encoded.indices), kept[bounds], encoded.dictionary)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``CHUNK_BYTES``, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + CHUNK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
