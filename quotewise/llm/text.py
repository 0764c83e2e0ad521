"""Word and shingle hashing over Arrow batches of UTF-8 text.

Words are runs of bytes that are no separators; ``A-Z`` is lower-cased first.
A word's hash is a polynomial over its bytes modulo 2**64, taken for all words
of a block at once from running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
#: Bytes of text that a worker handles at once. What it makes of them, hashes and
#: places of all words, takes many times that memory.
BATCH_BYTES = 2 * BLOCK_BYTES
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Column that numbers the rows of an operator's input.
ROW = "__row"


def _word_bytes(separators: set[int]) -> bytes:
    """Translation table: separators become blanks, A-Z becomes a-z."""
    lower = bytes(range(256)).lower()
    return bytes(32 if b in separators else b for b in lower)


#: Words between ASCII white space.
SPACED = _word_bytes({32, *range(9, 14)})
#: Words of ASCII letters, digits and any non-ASCII characters.
LETTERS = _word_bytes({*range(0, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that any of their bits may serve as a key."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        _powers = tuple(made)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has ``first[i]:first[i+1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # in the texts joined by single blanks
    ends: np.ndarray


def _blocks(data: bytes) -> Iterator[tuple[int, int]]:
    """Cut at blanks into blocks of about BLOCK_BYTES; words stay whole."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        if end < len(data):
            cut = data.rfind(b" ", start, end)
            cut = data.find(b" ", end) if cut < 0 else cut
            end = len(data) if cut < 0 else cut + 1
        yield start, end
        start = end


def split_words(texts: list[bytes | None], table: bytes = LETTERS) -> Words:
    """Hash every word of every text; a null text has no words."""
    data = b" ".join([t or b"" for t in texts] + [b""]).translate(table)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in _blocks(data):
        raw = np.frombuffer(data, np.uint8, high - low, low)
        inside = np.zeros(len(raw) + 2, np.int8)
        np.not_equal(raw, 32, out=inside[1:-1].view(bool))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        forward, back = powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * forward[:-1], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * back[begin]))
        starts.append(begin + low)
        ends.append(end + low)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, bounds), start, np.concatenate(ends))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, by their first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    forward, _ = powers(n + 1)
    out = hashes[: len(hashes) - n + 1] * forward[1]
    for j in range(1, n):
        out += hashes[j : len(hashes) - n + 1 + j] * forward[j + 1]
    return mix(out)


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return h.view(np.int64)


def lists_of(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def bound_batches(docs: DataFrame) -> None:
    """Have Spark hand texts to Python workers BATCH_BYTES at a time.

    Its usual limit suits short rows; with long texts, a worker and its executor
    would each hold several copies of a large batch. Holds for the session.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def numbered(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The named columns, the text as bytes, and a number for each row.

    Row numbers hold within one run only; write the result of the first pass
    (``session.materialise``) before anything reads them twice.
    """
    bound_batches(docs)
    kept = [F.col(f"`{c}`") for c in columns]
    return docs.select(F.monotonically_increasing_id().alias(ROW), *kept, F.col(f"`{text}`").cast("binary").alias("__text"))


def map_texts(
    docs: DataFrame, make: Callable[[list[bytes | None]], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Add to each row columns made from its text, which goes.

    ``make`` gets the texts of some rows, BATCH_BYTES at a time, and
    returns one Arrow array of the same length for each column of ``schema``.
    """
    from pyspark.sql.types import StructType

    bound_batches(docs)
    kept = [f for f in docs.schema.fields if f.name != "__text"]
    added = StructType.fromDDL(schema).fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, "__text"):
                made = make(part.column("__text").to_pylist())
                arrays = [part.column(f.name) for f in kept] + [made[f.name] for f in added]
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in [*kept, *added]])

    return docs.mapInArrow(run, StructType([*kept, *added]))


def small_parts(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``limit`` bytes, one row at least."""
    lengths = batch.column(column).cast(pa.large_binary())
    import pyarrow.compute as pc

    ends = np.cumsum(np.nan_to_num(pc.binary_length(lengths).fill_null(0).to_numpy(zero_copy_only=False)))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
