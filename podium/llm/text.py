"""Words and word hashes of whole texts, for functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

ODD = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: runs without space, tab, line feed, vertical tab, form feed, return."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(ODD) + hashes[i : i + n]
    return mix(total)


def strings(column: pa.Array | pa.ChunkedArray) -> Iterator[str | None]:
    """The values of an Arrow string column, one at a time."""
    for value in column:
        yield value.as_py()


def with_columns(batch: pa.RecordBatch | pa.Table, new: dict[str, pa.Array], drop: tuple[str, ...] = ()) -> dict[str, pa.Array]:
    """A batch's columns by name, with new ones added or put in place of columns of the same name."""
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in drop}
    return kept | new
