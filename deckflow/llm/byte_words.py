"""Words of many texts at once, cut out of their UTF-8 bytes with numpy and Arrow.

Arrow keeps the texts of a batch in one run of bytes. Cutting words there, and numbering equal ones,
costs far less than a Python object for each word. All separators are ASCII, so no character is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

AT_ONCE = 1 << 22  # bytes of text handled at once; a longer text is handled alone


def classes(*sets: str) -> np.ndarray:
    """For each byte the number of the set that holds it, from 1; 0 for all others."""
    table = np.zeros(256, np.uint8)
    for number, characters in enumerate(sets, 1):
        table[list(characters.encode("ascii"))] = number
    return table


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in runs of rows, each with the bytes of its texts and where each text ends in them.

    ``text`` names a column of type binary. Null counts as empty.
    """
    sizes = pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    first = 0
    while first < len(sizes):
        ends = np.cumsum(sizes[first:])
        count = max(1, int(np.searchsorted(ends, AT_ONCE, "right")))
        rows = batch.slice(first, count)
        data = b"".join(t for t in rows[text].to_pylist() if t)
        yield rows, np.frombuffer(data, np.uint8), ends[:count]
        first += count


def numbered(data: np.ndarray, kept: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Equal words get equal numbers: one number for each word, and the words that they stand for.

    A word holds the bytes marked in ``kept`` from one of ``starts`` up to the next.
    """
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
