"""Score texts for toxicity after undoing the usual ways to hide words.

A hidden word is read as sent through a noisy channel: letters became look-alike
digits or signs, were repeated, or had marks and blanks put between them. Each
suspicious word spans a lattice of letters it may stand for, and the Viterbi
path under a character trigram model of the whole corpus restores it. Restored
words are then weighed by how much more often they, or words with the same
beginning, occur in texts labelled toxic, and a logistic model of a text's
evidence gives its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.session import broadcast_if_small, materialise

#: Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Marks that may be put between the letters of a word.
FILLERS = ".-_*~'"
MARKS = b".,;:!?\"'()[]{}*&%$#"
DISGUISED = re.compile(r"[a-z].*[0-9@$!|+.\-_*~']|[0-9@$!|+].*[a-z]|(.)\1\1")
#: Single characters with marks or blanks between them. No character is both and a
#: begun run always matches, so the time stays in proportion to the text.
SPACED_OUT = re.compile(rb"(?<!\S)(?:[^\s.*_-][ .*_-]+){2,}(?:[^\s.*_-](?!\S))?")
CLASSES = 28  # a-z, outside a word, anything else
_CLASS = np.full(256, 27, np.int64)
_CLASS[[9, 10, 11, 12, 13, 32]] = 26
_CLASS[97:123] = _CLASS[65:91] = np.arange(26)
PREFIXES = (4, 5, 6)
#: Words whose weight a task remembers.
MAX_CACHED = 100_000


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of a character given the two before it, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in words.small_parts(batch, "__text", words.BLOCK_BYTES):
                data = b"  ".join([b"", *(t or b"" for t in part.column("__text").to_pylist()), b""])
                c = _CLASS[np.frombuffer(data, np.uint8)]
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    counts = np.zeros(CLASSES**3)
    counted = words.numbered(docs, text=text).select("__text").mapInArrow(count, "cell long, n long")
    for cell, n in counted.groupBy("cell").agg(F.sum("n")).collect():  # CLASSES**3 rows at most
        counts[cell] = n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    pairs = counts.sum(axis=0) + 0.1
    smooth = counts + 3 * pairs / pairs.sum(axis=1, keepdims=True)
    return np.log(smooth / smooth.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The most likely word behind a disguised one.

    States are the last two letters read. A character is read as itself, as a
    look-alike letter, or, if it repeats the last letter or is a mark between
    letters, as nothing; each reading but the first has a cost.
    """
    paths = {(26, 26): (0.0, "")}
    for char in word:
        code = int(_CLASS[ord(char)]) if ord(char) < 128 else 27
        readings = [(char, code, 0.0 if code < 26 else -4.0)]
        readings += [(c, ord(c) - 97, -1.0) for c in LOOKALIKES.get(char, "")]
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, read) in paths.items():
            options = [((b, code), score + cost + model[a, b, code], read + c) for c, code, cost in readings]
            if char in FILLERS or any(c == read[-1:] for c, _, _ in readings):
                options.append(((a, b), score - 3.0, read))
            for state, value, text in options:
                if state not in new or value > new[state][0]:
                    new[state] = (value, text)
        paths = new
    return max((score + model[a, b, 26], read) for (a, b), (score, read) in paths.items())[1]


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings."""
    return [b"=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)]


class _Weights(dict):
    """The most toxic weight among the features of a word, once restored."""

    def __init__(self, model: np.ndarray, weights: dict[bytes, float]):
        self.model, self.weights = model, weights

    def readings(self, word: bytes) -> list[bytes]:
        plain = word.strip(MARKS)
        if plain.isalpha() and plain == word and not DISGUISED.search(word.decode(errors="replace")):
            return [plain]
        text = word.decode(errors="replace").lower()
        return [plain, restore(text.strip(",;:?\"()[]{}"), self.model).encode()] if DISGUISED.search(text) else [plain]

    def __missing__(self, word: bytes) -> float:
        found = max(self.weights.get(f, 0.0) for r in self.readings(word) for f in features(r))
        if len(word) <= 64:
            self[word] = found
        return found

    def evidence(self, text: bytes | None) -> tuple[float, float]:
        """The greatest weight and the sum of those of all distinct words."""
        if len(self) > MAX_CACHED:
            self.clear()
        text = (text or b"").lower()
        found = [w for w in map(self.__getitem__, distinct_words(text)) if w]
        return max(found, default=0.0), sum(found)


def distinct_words(text: bytes) -> set[bytes]:
    """Words between white space, and runs of single characters as one word."""
    return {*text.split(), *(re.sub(rb"[\s.*_-]+", b"", m[0]) for m in SPACED_OUT.finditer(text))}


def balanced_sample(labelled: DataFrame, label: str, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each class, the same ones on every run."""
    share = F.pmod(F.xxhash64(f"`{key}`"), F.lit(1_000_000)) / 1_000_000
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    kept = F.lit(False)
    for value in (0, 1):
        kept = kept | ((F.col(label) == value) & (share < bound / max(counts.get(value, 0), 1)))
    return labelled.where(kept)


def fit(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 6000, min_texts: int = 5
) -> dict:
    """Fit the scorer: the character model on all texts, weights and logistic
    model on ``sample`` labelled texts of each class.

    Texts that share a sampled shingle count once, so that many copies of one
    text do not make its words look toxic. Without toxic labels all scores are
    low.
    """
    model = character_model(docs, text)
    labels = labels.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{label}`").alias("__label")).dropna().dropDuplicates(["__key"])
    labels = materialise(balanced_sample(labels, "__label", "__key", sample), "label-sample")
    source = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").cast("binary").alias("__text"))
    chosen = materialise(source.join(broadcast_if_small(labels), "__key"), "labelled-texts")
    reader = _Weights(model, {})

    def describe(texts: list[bytes | None]) -> dict[str, pa.Array]:
        found = words.split_words(texts)
        family = [int(words.signed(words.shingles(found.hashes[a:b], min(3, b - a) or 1)).min(initial=0)) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        rows = [list({f for w in distinct_words((t or b"").lower()) for r in reader.readings(w) for f in features(r)}) for t in texts]
        return {"family": pa.array(family, pa.int64()), "features": pa.array(rows, pa.list_(pa.binary()))}

    described = words.map_texts(chosen.drop("__key"), describe, "family bigint, features array<binary>")
    single = materialise(described.dropDuplicates(["family"]), "label-features")
    texts = {r[0]: r[1] for r in single.groupBy("__label").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    counted = single.select("__label", F.explode("features").alias("f")).groupBy("f").agg(F.sum("__label").alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    # At most a few per sampled text.
    weights = {bytes(r.f): r.w for r in counted.where(F.col("t") >= min_texts).select("f", odds.alias("w")).where("w > 2.5").collect()}
    scorer = {"characters": model, "weights": weights, "line": np.array([-6.0, 0.0, 0.0])}
    seen = _with_evidence(chosen, scorer).select("__label", "__greatest", "__total").toPandas()  # two numbers per sampled text
    if toxic and clean:
        scorer["line"] = _logistic(seen[["__greatest", "__total"]].to_numpy(), seen["__label"].to_numpy())
    return scorer


def _logistic(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Newton steps with a small penalty on the slopes."""
    x = np.column_stack([np.ones(len(evidence)), evidence[:, 0], np.log1p(evidence[:, 1])])
    line = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (label - p) - 0.5 * line
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3)
        line = line + np.linalg.solve(curve, slope)
    return line


def _with_evidence(docs: DataFrame, scorer: dict) -> DataFrame:
    weigh = _Weights(scorer["characters"], scorer["weights"])

    def score(texts: list[bytes | None]) -> dict[str, pa.Array]:
        greatest, total = zip(*map(weigh.evidence, texts), strict=True)
        return {"__greatest": pa.array(greatest, pa.float64()), "__total": pa.array(total, pa.float64())}

    return words.map_texts(docs, score, "__greatest double, __total double")


def score_texts(docs: DataFrame, scorer: dict, text: str = "text", score: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row, keeping rows and columns.

    A column already named ``score`` gives way. Null and empty texts hold no
    evidence and get the lowest score.
    """
    a, b, c = map(float, scorer["line"])
    found = _with_evidence(docs.drop(score).withColumn("__text", F.col(f"`{text}`").cast("binary")), scorer)
    logit = a + b * F.col("__greatest") + c * F.log1p("__total")
    return found.withColumn(score, 1 / (1 + F.exp(-logit))).drop("__greatest", "__total")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scorer = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_texts(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
