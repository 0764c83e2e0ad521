"""Near-duplicate groups by MinHash bands and odd sketches, links confirmed.

Texts with the same shingles are one node. The MinHash samples of a node are
cut into bands; nodes that share a band are candidates and, joined into coarse
clusters, meet in one task each. There the samples, folded into a parity bitmap
(an odd sketch), sort out pairs: the bits in which two sketches differ tell how
many samples do, most precisely for similar texts. Pairs that may be similar
are then confirmed on their full shingle sets.

A task walks through a cluster from node to node, comparing each one reached
with all not yet reached, so it emits one link per node and never all pairs.
Clusters too large for a task are split into blocks, and each two blocks meet.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.components import components
from quotewise.session import broadcast_if_small, materialise

BAND_ROWS = 6
MISSED = 1e-6  # share of links at the threshold that no band may show
SKETCH_BITS = 512
BLOCK_SHINGLES = 3_000_000


def n_bands(similarity: float) -> int:
    """Bands needed so that MISSED holds at the threshold."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_ROWS))


def shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle."""
    found = words.split_words(texts, words.SPACED)
    return [
        np.unique(words.shingles(found.hashes[a:b], min(n, b - a))) if b > a else np.zeros(0, np.uint64)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True)
    ]


def samples(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` MinHash samples of each set, none of which may be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    keys = words.mix(np.arange(1, n + 1, dtype=np.uint64))
    out = np.empty((len(sets), n), np.uint32)
    for i, key in enumerate(keys):
        factor, shift = np.uint32(key & np.uint64(0xFFFFFFFF)) | np.uint32(1), np.uint32(key >> np.uint64(32))
        out[:, i] = np.minimum.reduceat((flat ^ shift) * factor, starts)
    return out


def odd_sketches(sampled: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, 64 bits to a word."""
    n = sampled.shape[1]
    slot = words.mix(sampled.astype(np.uint64) * np.uint64(n) + np.arange(n, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flat = slot.astype(np.int64) + np.arange(len(sampled))[:, None] * SKETCH_BITS
    counts = np.bincount(flat.ravel(), minlength=len(sampled) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float, n: int) -> float:
    """Bits in which sketches of a linked pair differ at most, six deviations up."""
    differ = 2 * n * (1 - similarity) + 12 * math.sqrt(n * similarity * (1 - similarity))
    bits = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differ)
    return bits + 6 * math.sqrt(bits / 2)


def links(sets: list[np.ndarray], similarity: float, n: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs at or above the similarity."""
    sketches, sizes = odd_sketches(samples(sets, n)), np.array([len(s) for s in sets])
    vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    limit, percent = most_differing_bits(similarity, n), round(similarity * 100)
    mine = np.zeros(len(vocabulary), np.int64)
    waiting, reached, out = np.arange(len(sets)), [], []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[-1])], waiting[:-1]
        node = reached.pop()
        near = np.bitwise_count(sketches[waiting] ^ sketches[node]).sum(axis=1) <= limit
        near &= np.minimum(sizes[waiting], sizes[node]) * 100 >= percent * np.maximum(sizes[waiting], sizes[node])
        others = waiting[near]
        if not len(others):
            continue
        mine[ids[starts[node] : starts[node + 1]]] = 1
        shared = np.array([mine[ids[starts[o] : starts[o + 1]]].sum() for o in others])
        mine[ids[starts[node] : starts[node + 1]]] = 0
        linked = others[shared * 100 >= percent * (sizes[others] + sizes[node] - shared)]
        out += [(node, int(o)) for o in linked]
        reached += linked.tolist()
        waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return out


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Per document: ``key``, text_key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key among the documents reached over
    links, itself included; that document is kept. Null and blank texts have no
    shingles, are linked with nothing and are kept. Other columns are ignored.
    """
    bands = n_bands(similarity)
    n = bands * BAND_ROWS

    def scan(texts: list[bytes | None]) -> dict[str, pa.Array]:
        sets = shingle_sets(texts, shingle)
        full = [i for i, s in enumerate(sets) if len(s)]
        node: list[bytes | None] = [None] * len(texts)
        banded = np.zeros((0, bands), np.uint64)
        if full:
            for i in full:
                again = words.mix(sets[i] ^ np.uint64(0x5BF03635))
                node[i] = int(sets[i].sum()).to_bytes(8, "big") + int(again.sum()).to_bytes(8, "big")
            sampled = samples([sets[i] for i in full], n).reshape(-1, BAND_ROWS).astype(np.uint64)
            banded = words.shingles(np.ascontiguousarray(sampled).ravel(), BAND_ROWS)[::BAND_ROWS].reshape(-1, bands) + np.arange(bands, dtype=np.uint64)
        counts = np.zeros(len(texts), np.int64)
        counts[full] = bands
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(node, pa.binary()),
            "bands": words.lists_of(words.signed(banded.ravel()), counts),
        }

    source = words.numbered(docs, key, text=text).withColumn("text_key", F.md5("__text"))
    scanned = materialise(words.map_texts(source, scan, "n_shingles bigint, node binary, bands array<bigint>"), "minhash")
    nodes = scanned.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    coarse = components(banded.join(centres, "band").select(F.col("node").alias("a"), "b"))
    clusters = coarse.unionByName(coarse.select(F.col("b").alias("a"), "b").distinct())
    members = materialise(
        nodes.select("node", "text_key", "n_shingles").join(clusters.select(F.col("a").alias("node"), F.col("b").alias("cluster")), "node"),
        "clusters",
    )
    linked = components(_confirmed_links(docs, text, members, shingle, similarity, n))
    roots = linked.unionByName(linked.select(F.col("b").alias("a"), "b").distinct())
    labelled = materialise(
        scanned.drop("bands").join(roots.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").withColumn("root", F.coalesce("root", "node")),
        "labelled",
    )
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min(f"`{key}`").alias("component_id"))
    return (
        labelled.join(smallest, "root", "left")
        .withColumn("component_id", F.coalesce("component_id", f"`{key}`"))
        .select(f"`{key}`", "text_key", "n_shingles", "component_id", F.col(f"`{key}`").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _confirmed_links(docs: DataFrame, text: str, members: DataFrame, shingle: int, similarity: float, n: int) -> DataFrame:
    """Links (a, b) between nodes, one for each node that a walk reaches."""
    source = docs.select(F.col(f"`{text}`").cast("binary").alias("__text")).withColumn("text_key", F.md5("__text"))
    wanted = broadcast_if_small(members.select("text_key"))
    make = lambda texts: {"shingles": pa.array([words.signed(s) for s in shingle_sets(texts, shingle)], pa.list_(pa.int64()))}
    sets = words.map_texts(source.join(wanted, "text_key", "left_semi"), make, "shingles array<bigint>")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    # Each two blocks of a cluster meet; a cluster of one block meets itself.
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_blocks") - 1, F.lit(1)) - F.when(F.col("n_blocks") > 1, 0).otherwise(1)))
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", other)
        .where("n_blocks = 1 or block != other")
        .select("node", "text_key", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        found = links([np.asarray(s).view(np.uint64) for s in group["shingles"]], similarity, n)
        nodes = group["node"].tolist()
        return pd.DataFrame({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]})

    one_each = materialise(sets, "shingle-sets").dropDuplicates(["text_key"])
    return placed.join(one_each, "text_key").groupBy("cluster", "low", "high").applyInPandas(walk, "a binary, b binary")


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep one document of each group, with all its columns.

    Of rows that repeat both key and text, null or not, any one stays.
    """
    found = near_duplicates(docs, key=key, text=text, shingle=shingle, similarity=similarity)
    rows = found.groupBy(F.col(f"`{key}`").alias("__key"), F.col("text_key").alias("__text_key"), F.col("kept").alias("__kept")).count()
    marked = materialise(rows.where("not __kept or count > 1").drop("count"), "dropped")
    same = F.col(f"`{key}`").eqNullSafe(F.col("__key")) & F.md5(F.col(f"`{text}`").cast("binary")).eqNullSafe(F.col("__text_key"))
    repeated = broadcast_if_small(marked.where("__kept"))
    # Only repeated rows are shuffled with their texts.
    once = docs.join(repeated, same, "left_semi").dropDuplicates([key, text])
    return docs.join(broadcast_if_small(marked), same, "left_anti").unionByName(once)


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")
