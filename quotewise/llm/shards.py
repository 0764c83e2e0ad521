"""Write tokenised text in training order, as shards of fixed-length records.

Every sequence gets a slot by a keyed permutation of all sequence numbers, so
training reads the shards from start to end and may stop and go on anywhere:
sequence ``slot`` is record ``slot % per_shard`` of shard ``slot // per_shard``.
A record is ``length`` little-endian 16-bit ids and two zero bytes.

Until they lie in their shard, sequences are kept and moved compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.tokens import tokenizer_path, word_ids
from quotewise.session import materialise, work_dir

ROUNDS = 4


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0..n-1: a Feistel network over the next even number of
    bits, applied again while a value falls outside."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = words.mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(ROUNDS))
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (words.mix(right + k) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def write_shards(
    docs: DataFrame, path: str, *, text: str = "text", tokenizer: str | None = None, length: int = 2048, per_shard: int = 4096, key: int = 1, end_id: int = 1
) -> int:
    """Write the shards in a new folder ``path``; returns the number of sequences.

    The texts of each partition, each with ``end_id`` behind it, are one run of
    ids, cut into sequences; the last one is filled up with ``end_id``. Null
    and empty texts are that id alone, repeated rows are texts of their own, and
    texts of any length go on from one sequence to the next. No texts make no
    shards. A vocabulary of more than 65,536 entries is an error.
    """
    file = tokenizer_path(tokenizer)
    source = words.numbered(docs, text=text).select("__text")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        encode, end, size, rest = word_ids(file).encode, end_id.to_bytes(4, "little"), 4 * length, b""
        for batch in batches:
            for part in words.small_parts(batch, "__text", words.BLOCK_BYTES):
                run = rest + b"".join(encode(t) + end for t in part.column("__text").to_pylist())
                cut = len(run) - len(run) % size
                yield [run[i : i + size] for i in range(0, cut, size)]
                rest = run[cut:]
        if rest:
            yield [rest + end * ((size - len(rest)) // 4)]

    def packed(ids: np.ndarray) -> bytes:
        if ids.max() > 0xFFFF:
            raise ValueError(f"token id {ids.max()} does not fit 16 bits")
        return pa.compress(ids.astype("<u2").tobytes(), codec="zstd", asbytes=True)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for found in sequences(batches):
            ids = [packed(np.frombuffer(s, "<u4")) for s in found]
            numbers = np.arange(done, done + len(ids))
            done += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(numbers), pa.array(ids, pa.binary())], names=["part", "n", "ids"]
            )

    stored = materialise(source.mapInArrow(number, "part int, n long, ids binary"), "sequences")
    counts = dict(stored.groupBy("part").count().collect())  # one row a task
    total, firsts = 0, {}
    for part in sorted(counts):
        firsts[part], total = total, total + counts[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([firsts[p] for p in batch.column("part").to_pylist()], np.int64)
            slots = permute(first + batch.column("n").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("ids")], names=["slot", "ids"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [pa.decompress(i.as_buffer(), 2 * length, codec="zstd", asbytes=True) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("slot"), pa.array(ids, pa.binary())], names=["shard", "slot", "ids"])

    n_shards = max(1, -(-total // per_shard))
    (
        stored.mapInArrow(place, "slot long, ids binary")
        .select(F.floor(F.col("slot") / per_shard).cast("int").alias("shard"), "slot", "ids")
        .repartitionByRange(n_shards, "shard")
        .mapInArrow(unpack, "shard int, slot long, ids binary")
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", "\0\0")
        .text(path)
    )
    return total


def read_shards(spark: SparkSession, path: str, *, length: int = 2048, per_shard: int = 4096) -> DataFrame:
    """Rows slot, shard, start (byte in the shard) and ids of all sequences."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = 2 * length + 2
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                data = content.as_buffer()
                starts = np.arange(0, data.size, stride)
                ids = [data.slice(int(s), stride - 2).to_pybytes() for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts // stride + shard * per_shard), pa.array([shard] * len(ids), pa.int32()), pa.array(starts), pa.array(ids, pa.binary())],
                    names=["slot", "shard", "start", "ids"],
                )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]*$", 1).cast("int")
    return files.select(shard.alias("shard"), "content").mapInArrow(cut, "slot long, shard int, start long, ids binary")


def training_order_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards; returns where each sequence lies."""
    path = work_dir(spark, "shards")
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_shards(spark, path).select("slot", "shard", "start", F.crc32("ids").alias("ids_crc32"))
