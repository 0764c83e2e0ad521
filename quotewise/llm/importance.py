"""Draw the documents that look most like a target set of texts.

Word runs are hashed into buckets. How much more often a bucket occurs in the
target than in the documents gives its gain, and a document's weight is the mean
gain of its runs. Gumbel noise keyed by the document is added to the weight, so
taking the highest sums draws without replacement in proportion to importance,
and every run draws the same documents.

The hash is CRC-32, taken for all runs of a block of text at once. A CRC is
linear: each byte adds a value that depends only on the byte and on its distance
from the end of its run. These values stand in a table, so a run's hash is the
XOR of one lookup a byte, and of a constant for its length. Runs longer than the
table are cut into pieces as long as the table, folded one into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.llm import text as words
from quotewise.session import materialise

#: Distances from the end of a run that the tables cover.
REACH = 64
CRC_POLYNOMIAL = 0xEDB88320


def _after_zero(state: np.ndarray, byte_table: np.ndarray) -> np.ndarray:
    return (state >> np.uint32(8)) ^ byte_table[state & np.uint32(255)]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds by its distance from the end, and the constant of each length."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> np.uint32(1)) ^ np.where(last & np.uint32(1), np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    added, lengths = [last], [np.array([0xFFFFFFFF], np.uint32)]
    for _ in range(REACH):
        added.append(_after_zero(added[-1], last))
        lengths.append(_after_zero(lengths[-1], last))
    return np.stack(added[:REACH]), np.concatenate(lengths)


ADDED, LENGTHS = _tables()


def _shifted(state: np.ndarray) -> np.ndarray:
    """The states after REACH further zero bytes."""
    out = np.zeros_like(state)
    for i in range(4):
        out ^= ADDED[REACH - 1 - i][(state >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def _sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of what the bytes of each piece add; pieces are REACH long at most."""
    sums = np.zeros(len(starts), np.uint32)
    step = words.BLOCK_BYTES // REACH
    for at in range(0, len(starts), step):
        start, length = starts[at : at + step], (ends - starts)[at : at + step]
        stop = np.cumsum(length)
        place = np.arange(stop[-1])
        distance = np.repeat(stop, length) - 1 - place
        byte = data[np.repeat(start - stop + length, length) + place]
        sums[at : at + step] = np.bitwise_xor.reduceat(ADDED.ravel()[distance * 256 + byte], stop - length)
    return sums


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of bytes; spans hold a byte at least and may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    pieces = -(-(ends - starts) // REACH)
    first = np.cumsum(pieces) - pieces
    # The first piece takes what is left over, so that all others are full.
    number = np.arange(pieces.sum()) - np.repeat(first, pieces)
    stop = np.repeat(ends, pieces) - (np.repeat(pieces, pieces) - 1 - number) * REACH
    start = np.maximum(np.repeat(starts, pieces), stop - REACH)
    sums = _sums(data, start, stop)
    state = LENGTHS[(stop - start)[first]] ^ sums[first]
    long = np.flatnonzero(pieces > 1)
    folded = 1
    while len(long):
        state[long] = _shifted(state[long]) ^ sums[first[long] + folded]
        folded += 1
        long = long[pieces[long] > folded]
    return state ^ np.uint32(0xFFFFFFFF)


def _word_runs(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the text it is from,
    and the number of words of each text."""
    joined = b" ".join([b"", *(t or b"" for t in texts), b""]).translate(words.LETTERS)
    data = np.frombuffer(joined, np.uint8)
    kept = data != 32
    kept[1:] |= kept[:-1]  # one blank after each word
    place = np.cumsum(kept) - 1
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = place[np.concatenate([[0], np.cumsum(lengths)])]
    data = data[kept]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    source = np.searchsorted(bounds, starts, side="left") - 1
    found, origin = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in range(1, longest + 1):
        whole = np.flatnonzero(source[: len(source) - n + 1] == source[n - 1 :])
        found.append(crc32_of_spans(data, starts[whole], ends[whole + n - 1]).astype(np.int64) % buckets)
        origin.append(source[whole])
    return np.concatenate(found), np.concatenate(origin), np.bincount(source, minlength=len(texts))


def bucket_counts(docs: DataFrame, *, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in words.small_parts(batch, "__text", words.BLOCK_BYTES):
                total += np.bincount(_word_runs(part.column("__text").to_pylist(), longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    counted = words.numbered(docs, text=text).select("__text").mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # a row a bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's share of the target to its share of
    the source, rounded down, with one run more in every bucket."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, *, text: str = "text", longest: int = 1) -> DataFrame:
    """Add n_words, n_features and weight to every row; such columns give way."""
    gains_sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(texts: list[bytes | None]) -> dict[str, pa.Array]:
        gain = gains_sent.value
        bucket, source, n_words = _word_runs(texts, longest, len(gain))
        n = np.bincount(source, minlength=len(texts))
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, source, gain[bucket])
        return {"n_words": pa.array(n_words), "n_features": pa.array(n), "weight": pa.array(total // np.maximum(n, 1))}

    plain = docs.drop("n_words", "n_features", "weight").withColumn("__text", F.col(f"`{text}`").cast("binary"))
    return words.map_texts(plain, weigh, "n_words bigint, n_features bigint, weight bigint")


def _noise(key: str, seed: int) -> F.Column:
    """Gumbel noise in thousandths, from a hash of the seed and the key."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32))))


def _with_rank(rows: DataFrame, order: list[F.Column]) -> DataFrame:
    """Number rows in order, from 1. Ranges are sorted apart and start from the
    number of rows in those before them, so no task sees all rows."""
    place = F.monotonically_increasing_id()  # the range, and 33 bits for the place in it
    ranged = materialise(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", place), "ranked")
    part = F.shiftright("__place", 33)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part.alias("__range")).count().select(
        "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")
    )
    within = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.withColumn("__range", part).join(F.broadcast(starts), "__range")  # a row a range
    return numbered.withColumn("rank", F.col("__before") + within + 1).drop("__range", "__place", "__before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Weigh and draw documents by how much they resemble the target's texts.

    Returns every row of ``docs`` without its text, with the columns n_words,
    n_features (word runs, repeats counted), weight, score (weight plus noise)
    and rank. ``percent`` of the documents with ``min_words`` or more are drawn,
    those with the highest scores, ties to the smaller key; they have their place
    as rank, all others null.

    Null and empty texts have no features and the weight 0. A null key draws the
    noise of an empty one and comes before all others in ties. Repeated rows are
    documents of their own. Columns already named like the new ones give way.
    Texts of any length are read whole. An empty target leaves the gains to the
    documents' own counts.
    """
    counts = [bucket_counts(d, text=text, longest=longest, buckets=buckets) for d in (docs, target)]
    weighed = with_weights(docs, bucket_gains(*counts), text=text, longest=longest).drop(text, "score", "rank")
    scored = materialise(
        weighed.withColumns({"score": F.col("weight") + _noise(key, seed), words.ROW: F.monotonically_increasing_id()}), "weighed"
    )
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = _with_rank(scored.where(eligible), [F.desc("score"), F.asc(f"`{key}`"), F.asc(words.ROW)])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop(words.ROW)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    drawn = resample(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
