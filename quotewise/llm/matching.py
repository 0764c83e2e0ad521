"""Shingles of documents that may occur in a smaller set of texts.

A bitmap of fixed size over the hashes of the smaller set drops most other
shingles while a document is read. What passes is still only a candidate: an
exact join on the hashes follows. However many shingles the smaller set has,
the bitmap grows full but never longer, so nothing is lost, only less is saved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm import text as words

BITMAP_BITS = 22


def bitmap(grams: DataFrame, width: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap over the first ``width`` bits of the hashes; it grows full, never longer."""
    slot = F.shiftrightunsigned("gram", 64 - width)
    bits = np.zeros(1 << width, bool)
    packed = grams.groupBy((slot / 32).cast("int").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int"))).alias("bits")
    )
    for at, value in packed.toLocalIterator():
        bits[at * 32 : at * 32 + 32] = [value >> i & 1 for i in range(32)]
    return np.packbits(bits)


def matching_shingles(docs: DataFrame, key: str, text: str, grams: DataFrame) -> DataFrame:
    """One row a document: ``key``, its number of words, and the shingles that
    may be among ``grams`` (columns size and gram) with their first words."""
    sizes = sorted(r[0] for r in grams.select("size").distinct().collect())
    filled = docs.sparkSession.sparkContext.broadcast(bitmap(grams))

    def scan(texts: list[bytes | None]) -> dict[str, pa.Array]:
        found = words.split_words(texts)
        bits = np.unpackbits(filled.value).view(bool)
        starts, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in sizes:
            h = words.shingles(found.hashes, size)
            at = np.flatnonzero(bits[(h >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)])
            ends = found.first[np.searchsorted(found.first, at, side="right")]
            at = at[at + size <= ends]
            starts.append(at)
            grams.append(h[at])
        start, gram = np.concatenate(starts), np.concatenate(grams)
        order = np.argsort(start, kind="stable")
        start, gram = start[order], gram[order]
        doc = np.searchsorted(found.first, start, side="right") - 1
        counts = np.bincount(doc, minlength=len(texts))
        return {
            "n_words": pa.array(np.diff(found.first)),
            "starts": words.lists_of((start - found.first[doc]).astype(np.int32), counts),
            "grams": words.lists_of(words.signed(gram), counts),
        }

    return words.map_texts(
        words.numbered(docs, key, text=text), scan, "n_words bigint, starts array<int>, grams array<bigint>"
    )
