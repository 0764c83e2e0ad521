"""Remove long byte strings that occur more than once, by induced sorting.

Suffixes are sorted only where a repeat can be. Short substrings picked by
their hashes are anchors: any string of the length asked for holds at least one,
at the same place in each of its copies. Anchors that occur once are dropped.
For the others, the bytes around them go to the partition of their anchor, in
the order of the suffixes that start at the anchor; the shuffle sorts them on
disk, so a partition may be larger than memory.

Within one anchor the order of the suffixes that start a byte further left is
induced: it is that of the byte, then the order known so far. Common-prefix
lengths are carried along. A string is repeated where the suffix it begins
shares its whole length with a neighbour in that order.

Anchors whose surroundings are all alike need no sorting. Those with very many
different ones are dealt anew under longer anchors, again and again if need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.matching import bitmap
from quotewise.session import broadcast_if_small, materialise

OUTSIDE = b"\xff"  # in no UTF-8 text
MAX_SHAPES = 4000  # different surroundings sorted as one group
BITMAP_WIDTH = 25  # bits of an anchor's hash that tell whether it may be repeated
PARTS = 8  # into which the strings of a larger group are dealt


def _least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` values."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their places and hashes, and where their first and last string starts.

    An anchor is a substring of a quarter of ``length``. Each string of
    ``length`` belongs to the one in it with the least hash, the first of equals.
    """
    size = length // 4
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, np.zeros(0, np.uint64), none, none
    forward, back = words.powers(len(text) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(7)) * forward[:-1], dtype=np.uint64)])
    h = words.mix((sums[size:] - sums[:-size]) * back[: len(text) - size + 1])
    width = length - size + 1
    least = _least_in_windows(h, width)
    edge = np.full(width - 1, np.iinfo(np.uint64).max)
    most = ~_least_in_windows(~np.concatenate([~edge, least, ~edge]), width)
    at = np.flatnonzero(h == most)
    # The anchor of a string changes only where the least hash does, or behind an anchor.
    cuts = np.union1d(np.flatnonzero(least[1:] != least[:-1]), at[at < len(least) - 1]) + 1
    cuts = np.concatenate([[0], cuts])
    values, code = np.unique(h[at], return_inverse=True)
    place = code * len(h) + at
    order = np.argsort(place)
    owner = order[np.searchsorted(place[order], np.searchsorted(values, least[cuts]) * len(h) + cuts)]
    new = np.concatenate([[True], owner[1:] != owner[:-1]])
    first, at = cuts[new], at[owner[new]]
    return at, h[at], first, np.append(first[1:] - 1, len(least) - 1)


def repeated_starts(around: np.ndarray, group: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """For each row of bytes around an anchor, which strings also occur elsewhere.

    Rows are sorted by group, then by the bytes from the anchor on. Column s of
    the result is the string of ``length`` from byte s.
    """
    n, span = len(around), around.shape[1] - length
    order = np.arange(n)
    right = around[:, span:]
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    shared = np.concatenate([[0], np.where(group[1:] == group[:-1], common, 0), [0]])
    found = np.zeros((n, span + 1), bool)
    for start in range(span, -1, -1):
        if start < span:
            key = group[order] * 256 + around[order, start]
            new = np.argsort(key, kind="stable")
            before, after = new[:-1], new[1:]
            ranges = np.column_stack([before + 1, after + 1]).ravel()
            # Rows of one key keep their order, so each range runs forward.
            same = key[before] == key[after]
            ranges = ranges.reshape(-1, 2)[same].ravel()
            carried = np.zeros(n + 1, np.int64)
            if len(ranges):
                carried[1:n][same] = 1 + np.minimum.reduceat(shared, ranges)[::2]
            order, shared = order[new], carried
        found[order, start] = np.maximum(shared[:-1], shared[1:]) >= length
    inside = np.cumsum(around == OUTSIDE[0], axis=1)
    inside = np.hstack([np.zeros((n, 1), np.int64), inside])
    whole = inside[:, length:] == inside[:, : span + 1]
    return (found | (copies > 1)[:, None]) & whole


def _distinct_texts(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Texts long enough to hold a repeat, each once: text_key, __text and copied."""
    source = docs.select(F.col(f"`{text}`").cast("binary").alias("__text")).where(F.octet_length("__text") >= length)
    source = source.withColumn("text_key", F.md5("__text"))
    keys = broadcast_if_small(materialise(source.groupBy("text_key").count().where("count > 1").select("text_key"), "copied-keys"))
    copied = source.join(keys, "text_key", "left_semi").groupBy("text_key").agg(F.first("__text").alias("__text"))
    once = source.join(keys, "text_key", "left_anti").withColumn("copied", F.lit(False))
    return once.unionByName(materialise(copied, "copied-texts").withColumn("copied", F.lit(True)))


def _around(text: bytes, length: int, bits: np.ndarray) -> list[dict]:
    """Anchors of a text that may be repeated, with the bytes of their strings.

    ``at`` is where the surroundings start; bytes of no such string count as
    outside. Where a text repeats itself at once, as in a run of blanks, equal
    surroundings that touch are one row, the last of them starting at ``until``.
    """
    span = length - length // 4
    at, h, first, last = anchors(text, length)
    slot = (h >> np.uint64(64 - BITMAP_WIDTH)).astype(np.int64)
    kept = (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
    rows: list[dict] = []
    for at, gram, low, high in zip((at[kept] - span).tolist(), words.signed(h[kept]).tolist(), first[kept].tolist(), (last[kept] + length).tolist(), strict=True):
        around = OUTSIDE * (low - at) + text[low:high] + OUTSIDE * (at + span + length - high)
        if rows and low <= rows[-1]["until"] + rows[-1]["high"] and around == rows[-1]["around"]:
            rows[-1]["until"] = at
            rows[-1]["copies"] += 1
        else:
            rows.append({"at": at, "until": at, "copies": 1, "low": low - at, "high": high - at, "gram": gram, "around": around})
    return rows


def repeated_ranges(docs: DataFrame, *, text: str = "text", length: int = 400) -> DataFrame:
    """Byte ranges to remove: text_key (MD5 of the text) and ranges (low, high)."""
    source = _distinct_texts(docs, text, length)

    def hashes(texts: list[bytes | None]) -> dict[str, pa.Array]:
        found = [anchors(t or b"", length)[1] for t in texts]
        return {"grams": words.lists_of(words.signed(np.concatenate(found)), np.array([len(f) for f in found]))}

    counted = words.map_texts(source, hashes, "grams array<bigint>").select(F.explode("grams").alias("gram"))
    repeated = materialise(counted.groupBy("gram").count().where("count > 1").select("gram"), "anchors")
    filled = docs.sparkSession.sparkContext.broadcast(bitmap(repeated, BITMAP_WIDTH))

    def surroundings(texts: list[bytes | None]) -> dict[str, pa.Array]:
        kind = [("at", pa.int64()), ("until", pa.int64()), ("copies", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("gram", pa.int64()), ("around", pa.binary())]
        return {"anchors": pa.array([_around(t or b"", length, filled.value) for t in texts], pa.list_(pa.struct(kind)))}

    placed = materialise(
        words.map_texts(source, surroundings, "anchors array<struct<at bigint, until bigint, copies bigint, low int, high int, gram bigint, around binary>>")
        .select("text_key", "copied", F.inline("anchors"))
        .withColumn("shape", F.xxhash64("around")),
        "surroundings",
    )
    ranges = _repeated_ranges(placed, length, length - length // 4 + 1)
    # A text with copies is repeated as a whole.
    whole = source.where("copied").select("text_key", F.lit(0).cast("long").alias("low"), F.octet_length("__text").cast("long").alias("high"))
    return (
        placed.where("not copied")
        .select("text_key", "at", "until", "gram", "shape")
        .join(ranges, ["gram", "shape"])
        .select("text_key", (F.col("at") + F.col("low")).alias("low"), (F.col("until") + F.col("high")).alias("high"))
        .unionByName(whole)
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    )


def _repeated_ranges(placed: DataFrame, length: int, starts: int) -> DataFrame:
    """Ranges (gram, shape, low, high) of repeated strings within surroundings.

    ``placed`` has the anchor (gram), the bytes around it with their hash
    (shape), their number of copies, and which of them lie in the text.
    """
    inside = [F.sum("copies").alias("copies"), F.first("low").alias("low"), F.first("high").alias("high")]
    shapes = materialise(placed.groupBy("gram", "shape").agg(F.count("*").alias("places"), *inside), "shapes")
    grams = materialise(
        shapes.groupBy("gram").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).where("copies > 1").select("gram", "n"), "anchor-shapes"
    )
    # Surroundings that are all alike are repeated as a whole.
    alike = shapes.join(grams.where("n = 1"), "gram", "left_semi").select("gram", "shape", "low", "high")
    few = broadcast_if_small(grams.where(F.col("n").between(2, MAX_SHAPES)).select("gram"))
    again = broadcast_if_small(materialise(shapes.where("places > 1").select("gram", "shape"), "repeated-shapes"))
    ranges = alike.unionByName(_sorted_ranges(placed.join(few, "gram", "left_semi"), again, length, starts))
    many = grams.where(F.col("n") > MAX_SHAPES).select("gram")
    if many.isEmpty():
        return ranges
    frequent = placed.join(broadcast_if_small(many), "gram", "left_semi").groupBy("gram", "shape").agg(F.first("around").alias("around"), *inside)
    parts, width = _split(materialise(frequent, "frequent"), length, starts)
    within = parts.select("of_gram", "of_shape", "first", "gram", "shape").join(_repeated_ranges(parts, length, width), ["gram", "shape"])
    return ranges.unionByName(
        within.select(
            F.col("of_gram").alias("gram"), F.col("of_shape").alias("shape"), (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")
        )
    )


def _split(frequent: DataFrame, length: int, starts: int) -> tuple[DataFrame, int]:
    """Deal the strings around frequent anchors anew, by where they start.

    All strings that start in one part share the bytes between the last start
    and the first end, and these are their new anchor. Parts shrink until a
    string is its own anchor, so no group stays large.
    """
    width = -(-starts // PARTS)
    firsts = sorted({min(i, starts - width) for i in range(0, starts, width)})
    size = width - 1 + length
    parts = (
        frequent.withColumn("first", F.explode(F.array(*map(F.lit, firsts))))
        .select(
            F.col("gram").alias("of_gram"),
            F.col("shape").alias("of_shape"),
            "first",
            "copies",
            F.greatest(F.col("low") - F.col("first"), F.lit(0)).alias("low"),
            F.least(F.col("high") - F.col("first"), F.lit(size)).alias("high"),
            F.xxhash64("gram", "first", F.expr(f"substring(around, first + {width}, {length - width + 1})")).alias("gram"),
            F.expr(f"substring(around, first + 1, {size})").alias("around"),
        )
        .where(F.col("high") - F.col("low") >= length)
    )
    return parts.withColumn("shape", F.xxhash64("around")), width


def _sorted_ranges(placed: DataFrame, again: DataFrame, length: int, starts: int) -> DataFrame:
    """Ranges (gram, shape, low, high) of repeated strings, by induced sorting.

    Only surroundings in several places (``again``) are merged before the sort,
    so that most bytes are shuffled once.
    """
    placed = placed.select("gram", "shape", "around", "copies")
    merged = placed.join(again, ["gram", "shape"], "left_semi").groupBy("gram", "shape").agg(F.first("around").alias("around"), F.sum("copies").alias("copies"))
    ordered = placed.join(again, ["gram", "shape"], "left_anti").unionByName(merged).repartition("gram").sortWithinPartitions("gram", F.substring("around", starts, length))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            if not len(grams):
                continue
            cut = int(np.searchsorted(grams, grams[-1]))  # the last anchor may go on
            if cut or (waiting and waiting[-1].column("gram")[-1].as_py() != grams[0]):
                yield from induce([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        yield from induce(waiting)

    def induce(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks() if parts else None
        if not rows:
            return
        around = np.frombuffer(b"".join(rows["around"].to_pylist()), np.uint8).reshape(len(rows), -1)
        group = np.unique(rows["gram"].to_numpy(), return_inverse=True)[1]
        found = repeated_starts(around, group, rows["copies"].to_numpy(), length)
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1]
        yield pa.RecordBatch.from_arrays(
            [rows["gram"].combine_chunks().take(pa.array(row)), rows["shape"].combine_chunks().take(pa.array(row)), pa.array(low, pa.int32()), pa.array(high - 1 + length, pa.int32())],
            names=["gram", "shape", "low", "high"],
        )

    return ordered.mapInArrow(sort, "gram long, shape long, low int, high int")


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Per document: ``key``, n_bytes, n_removed, n_spans and kept, the bytes left.

    Repeats are judged on the whole input, in UTF-8, and never cross documents;
    all copies of a repeated string go, the first too. Null texts are empty;
    repeated documents get a row each; other columns are ignored.
    """
    ranges = materialise(repeated_ranges(docs, text=text, length=length), "repeats")
    source = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("binary").alias("text")).withColumn("text_key", F.md5("text"))
    joined = source.join(ranges, "text_key", "left").select(f"`{key}`", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.small_parts(batch, "text"):
                columns: list[list] = [[], [], [], []]
                for t, found in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist(), strict=True):
                    t, kept, end, spans = t or b"", [], 0, 0
                    for r in sorted(found or (), key=lambda r: r["low"]):
                        if r["low"] > end or not spans:
                            kept.append(t[end : r["low"]])
                            spans += 1
                        end = max(end, r["high"])
                    left = b"".join([*kept, t[end:]])
                    for column, value in zip(columns, (len(t), len(t) - len(left), spans, left), strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                    names=[key, "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind = joined.schema[key].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
