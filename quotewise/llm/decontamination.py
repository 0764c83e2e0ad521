"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark passage is a list of word shingles. To hold a share ``s`` of its
``n`` shingles a text must hold at least one of its ``n - ceil(s * n) + 1``
rarest, so only these are joined with the documents' shingles. A pair found
that way is a candidate where length and position allow it, and is then
checked in the document: all shingles in order for ``s = 1``, or else the
largest number of distinct ones inside any stretch as long as the passage.

One pass over the documents keeps just those shingles that may belong to a
passage (``matching``), so the joins see matches and not the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.matching import matching_shingles
from quotewise.session import broadcast_if_small, materialise


def passages(items: DataFrame, key: str, text: str, window: int | None, shingle: int) -> DataFrame:
    """Passages of the items: every run of ``window`` words, or whole items.

    Columns: item, n_words, size (words in a shingle), grams. An item shorter
    than the window is one passage; one without words gives none.
    """

    def cut(texts: list[bytes | None]) -> dict[str, pa.Array]:
        found = words.split_words(texts)
        rows = []
        for low, high in zip(found.first[:-1], found.first[1:], strict=True):
            n = int(high - low)
            length = min(window or n, n)
            size = min(shingle, length)
            grams = words.signed(words.shingles(found.hashes[low:high], size)) if n else []
            each = length - size + 1
            rows.append(
                [
                    {"n_words": length, "size": size, "grams": grams[i : i + each].tolist()}
                    for i in range(n - length + 1 if n else 0)
                ]
            )
        kind = pa.struct([("n_words", pa.int32()), ("size", pa.int32()), ("grams", pa.list_(pa.int64()))])
        return {"__passages": pa.array(rows, pa.list_(kind))}

    numbered = items.select(F.col(f"`{key}`").cast("string").alias("item"), F.col(f"`{text}`").cast("binary").alias("__text"))
    cut_items = words.map_texts(
        numbered, cut, "__passages array<struct<n_words int, size int, grams array<bigint>>>"
    )
    return cut_items.select("item", F.inline("__passages")).distinct()


def _covered(starts: np.ndarray, grams: np.ndarray, passage: dict, share: float) -> list[tuple[int, int]]:
    """Word ranges of the document that hold the passage."""
    wanted, length, size = np.array(passage["grams"]), passage["n_words"], passage["size"]
    if share >= 1:
        return [
            (s, s + length)
            for s in passage["begins"]
            if (low := np.searchsorted(starts, s)) is not None
            and _in_order(starts, grams, low, s, wanted)
        ]
    mine = np.isin(grams, wanted)
    at, ids = starts[mine], np.unique(grams[mine], return_inverse=True)[1]
    need, out = math.ceil(share * len(set(passage["grams"])) - 1e-9), []
    held = np.zeros(ids.max(initial=-1) + 1, np.int64)
    low = distinct = 0
    for high in range(len(at)):
        distinct += held[ids[high]] == 0
        held[ids[high]] += 1
        while at[high] + size - at[low] > length:
            held[ids[low]] -= 1
            distinct -= held[ids[low]] == 0
            low += 1
        if distinct >= need:
            out.append((int(at[low]), int(at[high]) + size))
    return out


def _in_order(starts: np.ndarray, grams: np.ndarray, low: int, start: int, wanted: np.ndarray) -> bool:
    """Whether the shingles from word ``start`` on are the wanted ones.

    Shingles of other sizes may lie between them, so each start is looked up.
    """
    high = np.searchsorted(starts, start + len(wanted))
    at, seen = starts[low:high] - start, grams[low:high]
    return len(np.unique(at[seen == wanted[at]])) == len(wanted)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int | None = 10,
    shingle: int = 5,
    share: float = 1.0,
) -> DataFrame:
    """Per document: ``key``, n_words, n_hit, items (sorted), contaminated.

    ``n_hit`` counts the words inside any passage found. ``window=None`` takes
    each item as one passage, of which ``share`` of the shingles must lie in a
    stretch of the document as long as the item. Null or empty texts have no
    words and hold nothing; repeated documents get a row each; repeated items
    are all named. An item without a key is looked for too, but not named. Other columns of both tables are ignored.
    """
    entries = materialise(
        passages(items, item_key, item_text, window, shingle).withColumn("passage", F.monotonically_increasing_id()),
        "passages",
    )
    grams = entries.select("size", F.explode(F.array_distinct("grams")).alias("gram")).distinct()
    scanned = materialise(matching_shingles(docs, key, text, grams), "matching-shingles")
    occurrences = scanned.select(
        words.ROW, "n_words", F.explode(F.arrays_zip("starts", "grams")).alias("o")
    ).select(words.ROW, F.col("n_words").alias("doc_words"), F.col("o.starts").alias("start"), F.col("o.grams").alias("gram"))
    rarity = occurrences.groupBy("gram").agg(F.count("*").alias("n"))
    by_rarity = Window.partitionBy("passage").orderBy(F.coalesce("n", F.lit(0)), "gram", "place")
    n_prefix = F.col("n_grams") - F.ceil(F.col("n_grams") * share - 1e-9) + 1
    prefixes = materialise(
        entries.select(
            "passage", F.col("n_words").alias("length"), F.size(F.array_distinct("grams")).alias("n_grams"), F.posexplode("grams").alias("place", "gram")
        )
        .join(rarity, "gram", "left")
        .withColumn("rank", F.dense_rank().over(Window.partitionBy("passage").orderBy(F.coalesce("n", F.lit(0)), "gram")))
        .withColumn("first", F.row_number().over(by_rarity))
        .where((F.col("rank") <= n_prefix) & F.col("n").isNotNull())
        .where((F.col("first") == 1) if share >= 1 else F.lit(True))
        .select("passage", "length", "place", "gram"),
        "prefixes",
    )
    begin = F.col("start") - F.col("place")
    fits = (begin >= 0) & (begin + F.col("length") <= F.col("doc_words")) if share >= 1 else (
        F.col("doc_words") >= F.floor(F.col("length") * share)
    )
    candidates = (
        occurrences.join(broadcast_if_small(prefixes), "gram")
        .where(fits)
        .groupBy(words.ROW, "passage")
        .agg(F.collect_set(begin if share >= 1 else F.lit(0)).alias("begins"))
        .join(broadcast_if_small(entries), "passage")
        .groupBy(words.ROW)
        .agg(F.collect_list(F.struct("item", "n_words", "size", "grams", "begins")).alias("passages"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, named = [], []
            for starts, grams, found, n in zip(*(batch.column(c) for c in ("starts", "grams", "passages", "n_words")), strict=True):
                covered, items = np.zeros(n.as_py() + 1 if found.is_valid else 1, np.int64), set()
                for passage in found.as_py() or ():
                    spans = _covered(np.asarray(starts.values), np.asarray(grams.values), passage, share)
                    for low, high in spans:
                        covered[low] += 1
                        covered[high] -= 1
                    if spans and passage["item"] is not None:
                        items.add(passage["item"])
                hits.append(int((np.cumsum(covered) > 0).sum()))
                named.append(sorted(items))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("n_words"), pa.array(hits, pa.int64()), pa.array(named, pa.list_(pa.string())), pa.array([h > 0 for h in hits], pa.bool_())],
                names=[key, "n_words", "n_hit", "items", "contaminated"],
            )

    kind = scanned.schema[key].dataType.simpleString()
    return scanned.join(candidates, words.ROW, "left").mapInArrow(
        verify, f"`{key}` {kind}, n_words bigint, n_hit bigint, items array<string>, contaminated boolean"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", share: float = 0.8, **columns
) -> DataFrame:
    """Keep documents that hold no item to a share of its five-word shingles.

    All columns stay. A document is known by its key and text, null keys too.
    """
    known = docs.withColumn("__known", F.struct(F.col(f"`{key}`").alias("key"), F.md5(F.col(f"`{text}`").cast("binary")).alias("text")))
    found = find_passages(known, items, key="__known", text=text, window=None, share=share, **columns)
    dropped = materialise(found.where("contaminated").select(F.col("__known.key").alias("__key"), F.col("__known.text").alias("__text_key")).distinct(), "contaminated")
    same = F.col(f"`{key}`").eqNullSafe(F.col("__key")) & (F.md5(F.col(f"`{text}`").cast("binary")) == F.col("__text_key"))
    return docs.join(broadcast_if_small(dropped), same, "left_anti")


def benchmark_hits(spark, sf_dir: str) -> DataFrame:
    """All documents with the words they share with any benchmark item, by
    windows of ten words."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
