"""Drop lines whose template recurs across documents, by a log-template tree.

A line's path in the tree is its number of words and its first two words;
words with digits are variable fields from the start. Within a leaf, a word
that few lines have at its place is a variable field too, and what remains is
the line's template. Templates found in enough unrelated documents are dropped.
Short lines have no variable fields: they recur word for word or not at all.

Copies of one document share all their lines, which says nothing about those
lines. Each line comes with MinHash samples of the rest of its document;
documents with the same template that share more than two of them are linked,
and each group of linked documents counts once. A document with too little else
to sample is linked with none.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.components import components
from quotewise.llm.matching import BITMAP_BITS, bitmap
from quotewise.session import materialise

LEADING = 2
SHINGLE = 3
N_SAMPLES = 8
MAX_SHARED = 2
MAX_PICKS = 4  # nodes of a template with which all its others are compared
VARIABLE = np.uint64(0)

#: Two documents are linked if they share the samples at any of these places.
LINKING = list(combinations(range(N_SAMPLES), MAX_SHARED + 1))


def _masked_lines(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, words.Words]:
    """For each non-blank line: its document, number there, first word and leaf."""
    data = np.frombuffer(b" ".join([t or b"" for t in texts] + [b""]), np.uint8)
    found = words.split_words(texts, words.SPACED)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    hashes = np.where(digits[found.ends] > digits[found.starts], VARIABLE, found.hashes)
    breaks = np.flatnonzero(data == 10)
    doc = np.repeat(np.arange(len(texts)), np.diff(found.first))
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    line = np.searchsorted(breaks, found.starts) - np.searchsorted(breaks, np.cumsum(sizes) - sizes)[doc]
    first = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(line, prepend=-1))
    length = np.diff(np.append(first, len(doc)))
    leaf = length.astype(np.uint64)
    for j in range(LEADING):
        word = np.where(length > j, hashes[np.minimum(first + j, len(hashes) - 1)] if len(hashes) else VARIABLE, VARIABLE)
        leaf = words.mix(leaf * np.uint64(31) + word)
    return doc[first], line[first], first, leaf, found._replace(hashes=hashes)


class _Around:
    """Least hashes, under several keys, of a document's shingles before and
    after any place."""

    def __init__(self, hashes: np.ndarray):
        keys = words.mix(np.arange(1, N_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
        keyed = words.shingles(hashes, SHINGLE)[None, :] * keys[:, None]
        none = np.full((N_SAMPLES, 1), np.iinfo(np.uint64).max)
        self.before = np.hstack([none, np.minimum.accumulate(keyed, axis=1)])
        self.after = np.hstack([np.minimum.accumulate(keyed[:, ::-1], axis=1)[:, ::-1], none])

    def samples(self, start: int, end: int) -> list[int]:
        """Samples of the document without its words from start to end."""
        last = self.before.shape[1] - 1
        before, after = min(max(0, start - SHINGLE + 1), last), min(end, last)
        if not before and after == last:
            return []
        return words.signed(np.minimum(self.before[:, before], self.after[:, after])).tolist()


def _in_enough_groups(nodes: DataFrame, min_documents: int) -> DataFrame:
    """The nodes of templates that keep ``min_documents`` groups when documents are linked.

    Most lines of a document come with the same samples, and so do those of its
    copies, so distinct samples are linked once for all templates.
    """
    drawn = nodes.select("drawn", "samples").dropDuplicates(["drawn"])
    keys = [F.xxhash64(F.lit(n), *[F.col("samples")[i] for i in at]) for n, at in enumerate(LINKING)]
    keyed = drawn.select("drawn", F.explode(F.array(*keys)).alias("key"))
    centres = keyed.groupBy("key").agg(F.min("drawn").alias("b"), F.count("*").alias("n")).where("n > 1")
    linked = components(keyed.join(centres, "key").select(F.col("drawn").alias("a"), "b"))
    grouped = nodes.join(linked.select(F.col("a").alias("drawn"), "b"), "drawn", "left")
    groups = grouped.select("leaf", "template", F.coalesce("b", "drawn").alias("group")).distinct().groupBy("leaf", "template").count()
    return nodes.join(groups.where(F.col("count") >= min_documents), ["leaf", "template"], "left_semi")


def _hard_to_cover(nodes: DataFrame, min_documents: int) -> DataFrame:
    """The nodes of templates that a few of them do not show to be too rare.

    Of each template one node is picked, and all that are linked with it leave;
    then one of the others, and so on. Each pick stands for one group at most, so a
    template with too few picks and nodes left has too few groups. Every node is
    compared with one other a round, however many copies a document has.
    """
    template, picks = ["leaf", "template"], min(MAX_PICKS, min_documents - 1)
    left = nodes
    for _ in range(picks):
        picked = left.groupBy(*template).agg(F.min(F.struct("drawn", "samples"))["samples"].alias("picked"))
        shared = sum((F.col("samples")[i] == F.col("picked")[i]).cast("int") for i in range(N_SAMPLES))
        left = materialise(left.join(picked, template).where(shared <= MAX_SHARED).drop("picked"), "uncovered")
    hard = left.groupBy(*template).count().where(F.col("count") >= min_documents - picks)
    return nodes.join(hard, template, "left_semi")


def _recurring(with_template: DataFrame, min_documents: int) -> DataFrame:
    """Templates (leaf, template) found in enough unrelated documents."""
    template = ["leaf", "template"]
    own = F.array(*[F.xxhash64("text_key", F.lit(i)) for i in range(N_SAMPLES)])
    sampled = with_template.withColumn("samples", F.when(F.size("samples") > 0, F.col("samples")).otherwise(own))
    one_each = sampled.groupBy(*template, "text_key").agg(F.min("samples").alias("samples"))
    nodes = materialise(one_each.select(*template, "samples", F.xxhash64("samples").alias("drawn")).distinct(), "sampled")
    each = nodes.select(*template, "drawn", F.posexplode("samples").alias("i", "sample"))
    shared = each.groupBy(*template, "i", "sample").agg(F.min("drawn").alias("drawn"), F.count("*").alias("n"))
    # A sample that no other node has names the only one that has it. Nodes with
    # enough of these have no links, and most templates are settled by them.
    alone = shared.where("n = 1").groupBy(*template, "drawn").count().where(F.col("count") >= N_SAMPLES - MAX_SHARED)
    settled = materialise(alone.groupBy(*template).count().where(F.col("count") >= min_documents).select(*template), "settled")
    possible = nodes.groupBy(*template).count().where(F.col("count") >= min_documents).join(settled, template, "left_anti")
    open_nodes = materialise(nodes.join(possible, template, "left_semi"), "open")
    # Most lines of one much-copied document are settled here, without looking for all links.
    left = materialise(_hard_to_cover(open_nodes, min_documents), "open")
    return settled.unionByName(_in_enough_groups(left, min_documents).select(*template).distinct())


def recurring_lines(
    docs: DataFrame, *, text: str = "text", min_documents: int = 5, min_words: int = 4, min_fixed: float = 0.6
) -> DataFrame:
    """Lines to drop: text_key (MD5 of the text) and lines, their numbers from 0.

    A template needs a share ``min_fixed`` of its words fixed, all of them if it
    has fewer than ``min_words``, and ``min_documents`` unrelated documents.
    """
    source = words.numbered(docs, text=text).withColumn("text_key", F.md5("__text")).drop(words.ROW)

    def leaves(texts: list[bytes | None]) -> dict[str, pa.Array]:
        doc, _, _, leaf, _ = _masked_lines(texts)
        return {"leaves": words.lists_of(words.signed(leaf), np.bincount(doc, minlength=len(texts)))}

    counted = words.map_texts(source, leaves, "leaves array<bigint>").select(F.explode("leaves").alias("gram"))
    frequent = docs.sparkSession.sparkContext.broadcast(
        bitmap(materialise(counted.groupBy("gram").count().where(F.col("count") >= min_documents), "leaves"))
    )

    def lines(texts: list[bytes | None]) -> dict[str, pa.Array]:
        doc, line, first, leaf, found = _masked_lines(texts)
        last = np.append(first[1:], len(found.hashes))
        bits = np.unpackbits(frequent.value).view(bool)
        variable = np.concatenate([[0], np.cumsum(found.hashes == VARIABLE)])
        possible = (last - first >= min_words) | (variable[last] == variable[first])
        rows: list[list[dict]] = [[] for _ in texts]
        known, around = -1, None
        for i in np.flatnonzero(bits[(leaf >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)] & possible):
            if doc[i] != known:
                known = doc[i]
                around = _Around(found.hashes[found.first[known] : found.first[known + 1]])
            start = found.first[known]
            rows[known].append(
                {
                    "line": int(line[i]),
                    "leaf": int(words.signed(leaf[i : i + 1])[0]),
                    "words": words.signed(found.hashes[first[i] : last[i]]).tolist(),
                    "samples": around.samples(int(first[i] - start), int(last[i] - start)),
                }
            )
        kind = pa.struct([("line", pa.int32()), ("leaf", pa.int64()), ("words", pa.list_(pa.int64())), ("samples", pa.list_(pa.int64()))])
        return {"lines": pa.array(rows, pa.list_(kind))}

    described = words.map_texts(source, lines, "lines array<struct<line int, leaf bigint, words array<bigint>, samples array<bigint>>>")
    held = materialise(
        described.where(F.size("lines") > 0)
        .select("text_key", F.inline("lines"))
        .withColumn("shape", F.xxhash64("leaf", "words")),
        "lines",
    )
    places = held.select("text_key", "line", "leaf", "shape").distinct()
    shapes = held.groupBy("leaf", "shape").agg(F.first("words").alias("words")).join(places.groupBy("leaf", "shape").agg(F.count("*").alias("n")), ["leaf", "shape"])
    at_place = shapes.select("leaf", "shape", "n", F.posexplode("words").alias("place", "word"))
    fixed = at_place.groupBy("leaf", "place", "word").agg(F.sum("n").alias("lines")).where((F.col("lines") >= min_documents) & (F.col("word") != 0))
    templates = (
        at_place.join(fixed, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "shape")
        .agg(
            F.sum(F.when(F.col("lines").isNotNull(), F.xxhash64("place", "word").cast("decimal(38,0)"))).alias("template"),
            F.count("lines").alias("n_fixed"),
            F.count("*").alias("n_words"),
        )
        .where(F.col("n_fixed") >= F.when(F.col("n_words") < min_words, 1.0).otherwise(min_fixed) * F.col("n_words"))
        .select("leaf", "shape", "template")
    )
    with_template = materialise(
        held.select("text_key", "line", "leaf", "shape", "samples").join(templates, ["leaf", "shape"]).drop("shape"), "templates"
    )
    recurring = _recurring(with_template, min_documents)
    return (
        with_template.join(recurring, ["leaf", "template"], "left_semi").groupBy("text_key").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def drop_recurring_lines(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents without recurring lines, plus n_dropped, their number.

    All rows and other columns stay (a column n_dropped is replaced). Null and
    empty texts stay as they are; a text all of whose lines recur becomes empty.
    """
    dropped = materialise(recurring_lines(docs, text=text, **options), "recurring-lines")
    found = docs.drop("n_dropped").withColumn("__text_key", F.md5(F.col(f"`{text}`").cast("binary"))).join(
        dropped.select(F.col("text_key").alias("__text_key"), F.col("lines").alias("__lines")), "__text_key", "left"
    )
    kept = F.filter(F.split(f"`{text}`", "\n", -1), lambda line, i: ~F.array_contains("__lines", i))
    return found.select(
        *[
            F.when(F.col("__lines").isNull(), F.col(f"`{c}`")).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else F.col(f"`{c}`")
            for c in docs.columns
            if c != "n_dropped"
        ],
        F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).alias("n_dropped"),
    )


def without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that recur across unrelated ones."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
