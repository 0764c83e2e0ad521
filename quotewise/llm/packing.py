"""Pack documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are dealt at random into groups of bounded size. Each group is packed by best
fit, longest first, and then improved by a local search: while there are more
bins than the total length needs, documents move out of the emptiest bins, or
change places with shorter ones (one for one, two for one or one for two), in
bins that are fuller. Each step moves length to the fuller bin and so raises
the sum of squared fills; it ends when bins run empty or no step is left.
Bins that stay underfull are opened again and packed across groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewise.llm import text as words
from quotewise.llm.tokens import tokenizer_path, word_ids
from quotewise.session import materialise

GROUP_PIECES = 16_384


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin
    that has room."""
    bins: list[list[int]] = []
    spaces: list[int] = []  # free spaces that some bin has, sorted
    by_space: dict[int, list[int]] = {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(spaces, lengths[piece])
        if at < len(spaces):
            space = spaces[at]
            target = by_space[space].pop()
            if not by_space[space]:
                spaces.pop(at)
        else:
            space, target = capacity, len(bins)
            bins.append([])
        bins[target].append(piece)
        left = space - lengths[piece]
        if left:
            if not by_space.get(left):
                by_space[left] = []
                insort(spaces, left)
            by_space[left].append(target)
    return bins


def _options(pieces: list[int], lengths: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """Lengths that one or two of the pieces have together, one choice each."""
    distinct = {lengths[p]: (p,) for p in pieces}
    found = {}
    for i, a in enumerate(pieces):
        if distinct.get(lengths[a]) != (a,):
            twin = distinct[lengths[a]][0]
            found.setdefault(2 * lengths[a], (a, twin))
            continue
        for b in pieces[:i]:
            if distinct[lengths[b]] == (b,):
                found.setdefault(lengths[a] + lengths[b], (a, b))
    return sorted((found | distinct).items())


class _Underfull:
    """One or two pieces that may leave each underfull bin, as flat arrays."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths, self.capacity = bins, lengths, capacity
        self.fill = np.array([sum(lengths[p] for p in b) for b in bins], np.int64)
        self.options: dict[int, list] = {}
        self.table = np.zeros((4, 0), np.int64)
        self.renew(np.flatnonzero(self.fill < capacity).tolist())

    def renew(self, changed: list[int]) -> None:
        """List the options of the changed bins anew; full and empty ones have none."""
        rows = []
        for i in changed:
            self.options.pop(i, None)
            if 0 < self.fill[i] < self.capacity:
                own = self.options[i] = _options(self.bins[i], self.lengths)
                rows += [(size, i, len(out), k) for k, (size, out) in enumerate([(0, ()), *own])]
        kept = self.table[:, ~np.isin(self.table[1], changed)]
        self.table = np.concatenate([kept, np.array(rows, np.int64).reshape(-1, 4).T], axis=1)

    def step(self, donor: int) -> bool:
        """The exchange that takes most from ``donor`` to a bin at least as full."""
        best = (0, 0, ())
        sizes, bins, counts, choices = self.table
        others = (bins != donor) & (self.fill[bins] >= self.fill[donor])
        room = self.capacity - self.fill[bins]
        for size, leaving in self.options[donor]:
            if size <= best[0]:
                continue
            gain = size - sizes
            fits = others & (gain > best[0]) & (gain <= room) & (len(leaving) + counts <= 3)
            if fits.any():
                at = int(np.argmax(np.where(fits, gain, 0)))
                best = (int(gain[at]), at, leaving)
        gain, at, leaving = best
        if not gain:
            return False
        target, k = int(bins[at]), int(choices[at])
        coming = self.options[target][k - 1][1] if k else ()
        self.bins[donor] = [p for p in self.bins[donor] if p not in leaving] + list(coming)
        self.bins[target] = [p for p in self.bins[target] if p not in coming] + list(leaving)
        self.fill[donor] -= gain
        self.fill[target] += gain
        self.renew([donor, target])
        return True


def pack_group(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers, none longer than ``capacity`` in all."""
    bins = best_fit(lengths, capacity)
    needed = -(-sum(lengths) // capacity)
    improved = len(bins) > needed
    while improved:
        underfull, improved = _Underfull(bins, lengths, capacity), False
        for donor in sorted(underfull.options, key=lambda i: underfull.fill[i]):
            while donor in underfull.options and underfull.step(donor):
                improved = True
        bins = [b for b in bins if b]
        improved &= len(bins) > needed
    return bins


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    Offsets within a sequence start at 0 without gaps. Rows are kept as they
    are, repeated ones too; an empty table stays empty.
    """
    pieces = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(0).cast("long")})
    full = pieces.where(F.col(length) >= capacity).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    left, done, round_no = pieces.where(F.col(length) < capacity), [full], 0
    n_left = left.count()
    while n_left:
        n_groups = -(-n_left // GROUP_PIECES)
        packed = materialise(_pack_groups(left, n_groups, capacity, length, round_no), "packed")
        settled = F.col("__fill") >= (0 if n_groups == 1 else capacity - capacity // 256)
        done.append(packed.where(settled).drop("__fill"))
        left = packed.where(~settled).drop("__fill")
        before, n_left, round_no = n_left, left.count(), round_no + 1
        if n_left > before // 2:
            done.append(left)
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _pack_groups(pieces: DataFrame, n_groups: int, capacity: int, length: str, round_no: int) -> DataFrame:
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group[length].tolist()
        sequence, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for number, pieces_in in enumerate(pack_group(lengths, capacity)):
            at = 0
            for p in pieces_in:
                sequence[p], offset[p] = number, at
                at += lengths[p]
            fill[pieces_in] = at
        first = (round_no * 2**20 + key[0]) * 2**32
        return group.drop(columns="__group").assign(sequence_id=sequence + first, offset=offset, __fill=fill)

    dealt = pieces.withColumn("__group", F.floor(F.rand(seed=round_no) * n_groups))
    schema = StructType(pieces.schema.fields).add("__fill", "long")
    return dealt.groupBy("__group").applyInPandas(run, schema)


def token_pieces(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    A document is its ids and ``end_id``; null and empty texts are that id
    alone. Columns: ``key``, piece, start, length, ids_crc32.
    """
    path, step = tokenizer_path(tokenizer), 4 * capacity

    def cut(texts: list[bytes | None]) -> dict[str, pa.Array]:
        encode, end, rows = word_ids(path).encode, end_id.to_bytes(4, "little"), []
        for t in texts:
            ids = encode(t) + end
            parts = [ids[i : i + step] for i in range(0, len(ids), step)]
            rows.append(
                [
                    {"piece": i, "start": i * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                    for i, p in enumerate(parts)
                ]
            )
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return {"pieces": pa.array(rows, pa.list_(kind))}

    return words.map_texts(
        words.numbered(docs, key, text=text),
        cut,
        "pieces array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>",
    ).select(f"`{key}`", F.inline("pieces"))


def pack_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", capacity: int = 4096) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack(materialise(token_pieces(docs, key=key, text=text, capacity=capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
