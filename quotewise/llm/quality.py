"""Score texts for quality from labels of whole texts.

A label says how good a text is, not which part made it so. A text is therefore
taken as a bag of passages. Each passage is encoded by how its characters follow
each other and how much it repeats; gated attention, learned from the labels of
whole texts, weighs the passages; the weighted mean of their encodings gives the
score. A long text that is good but for one passage of junk, or the reverse, is
judged by the passages that matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import text as words
from quotewise.llm.toxicity import balanced_sample
from quotewise.session import broadcast_if_small, materialise

#: Bytes of a passage; the last one of a text may be shorter.
PASSAGE_BYTES = 800
#: Kinds of characters: letters, capitals, digits, white space, marks of prose, others.
KINDS = 6
_KIND = np.full(256, 5, np.int64)
_KIND[97:123] = _KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 3
_KIND[np.frombuffer(b".,;:?!'\"()-", np.uint8)] = 4
#: Numbers of a passage's encoding: runs of three kinds, and four on repetition.
WIDTH = KINDS**3 + 4


def _repeats(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Places whose hash also stands earlier in the same group."""
    keyed = hashes ^ words.mix(group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    return order[1:][keyed[order[1:]] == keyed[order[:-1]]]


def encode_passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The encodings of all passages, and the number of passages of each text.

    A null or empty text has one passage, encoded as zeros.
    """
    data = np.frombuffer(b" ".join([t or b"" for t in texts] + [b"  "]), np.uint8)
    lengths = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
    passages = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    first = np.cumsum(passages) - passages
    begin = np.cumsum(lengths + 1) - lengths - 1
    total = int(passages.sum())

    kind = _KIND[data]
    inside = np.ones(len(data), bool)
    inside[begin + lengths] = False
    inside[-2:] = False
    place = np.flatnonzero(inside)
    source = np.repeat(np.arange(len(texts)), lengths)
    passage = first[source] + (place - begin[source]) // PASSAGE_BYTES
    run = (kind[place] * KINDS + kind[place + 1]) * KINDS + kind[place + 2]
    size = np.bincount(passage, minlength=total)
    counts = np.bincount(passage * KINDS**3 + run, minlength=total * KINDS**3).reshape(total, -1)

    found = words.split_words(texts, words.SPACED)
    of = np.repeat(np.arange(len(texts)), np.diff(found.first))
    passage = first[of] + (found.starts - begin[of]) // PASSAGE_BYTES
    n_words = np.maximum(np.bincount(passage, minlength=total), 1)
    same = np.zeros(len(of), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])
    runs = words.shingles(found.hashes, 3)
    whole = np.flatnonzero(of[2:] == of[: len(runs)])
    again = whole[_repeats(runs[whole], of[whole])]
    twice = _repeats(found.hashes, passage)
    shares = [
        np.bincount(passage[same], minlength=total) / n_words,
        np.bincount(passage[again], minlength=total) / n_words,
        np.bincount(passage[twice], minlength=total) / n_words,
        n_words / PASSAGE_BYTES,
    ]
    encoded = np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]), *shares]).astype(np.float32)
    encoded[size == 0] = 0
    return encoded, passages


class AttentionModel:
    """A hidden layer, gated attention over the passages of a text, a logistic output."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)
        start = {
            "hide": rng.normal(0, WIDTH**-0.5, (WIDTH, hidden)), "shift": np.zeros(hidden),
            "look": rng.normal(0, 0.3, (hidden, gates)), "gate": rng.normal(0, 0.3, (hidden, gates)),
            "attend": rng.normal(0, 0.3, gates), "out": np.zeros(hidden), "base": np.zeros(1),
        }
        self.weights = {name: values.astype(np.float32) for name, values in start.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.tanh(x @ w["hide"] + w["shift"])
        look, gate = np.tanh(hidden @ w["look"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (look * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, first)[text])
        share /= np.add.reduceat(share, first)[text]
        mixed = np.add.reduceat(share[:, None] * hidden, first)
        return {"hidden": hidden, "look": look, "gate": gate, "share": share, "mixed": mixed, "logit": mixed @ w["out"] + w["base"]}

    def scores(self, encoded: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """The score of each text, given the passages of all in order."""
        if not len(passages):
            return np.zeros(0)
        first, text = np.cumsum(passages) - passages, np.repeat(np.arange(len(passages)), passages)
        return 1 / (1 + np.exp(-self._forward((encoded - self.mean) / self.scale, first, text)["logit"]))

    def _slopes(self, x: np.ndarray, first: np.ndarray, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first, text)
        miss = (1 / (1 + np.exp(-f["logit"])) - label) / len(label)
        per_text = miss[:, None] * w["out"]
        pull = (per_text[text] * f["hidden"]).sum(axis=1)
        energy = f["share"] * (pull - np.add.reduceat(f["share"] * pull, first)[text])
        gated = energy[:, None] * w["attend"]
        look, gate = gated * f["gate"] * (1 - f["look"] ** 2), gated * f["look"] * f["gate"] * (1 - f["gate"])
        hidden = f["share"][:, None] * per_text[text] + look @ w["look"].T + gate @ w["gate"].T
        before = hidden * (1 - f["hidden"] ** 2)
        return {
            "hide": x.T @ before, "shift": before.sum(axis=0), "look": f["hidden"].T @ look, "gate": f["hidden"].T @ gate,
            "attend": (f["look"] * f["gate"]).T @ energy, "out": f["mixed"].T @ miss, "base": miss.sum(keepdims=True),
        }

    def fit(self, encoded: np.ndarray, passages: np.ndarray, label: np.ndarray, rounds: int = 400, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Adam on all texts at once. Labels of one class only set the base rate."""
        self.weights["base"][:] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
        if len(set(label.tolist())) < 2:
            return self
        self.mean, self.scale = encoded.mean(axis=0), encoded.std(axis=0) + 0.01
        x, label = (encoded - self.mean) / self.scale, label.astype(np.float32)
        first, text = np.cumsum(passages) - passages, np.repeat(np.arange(len(passages)), passages)
        moved = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            for name, slope in self._slopes(x, first, text, label).items():
                slope = slope + decay * self.weights[name]
                mean, square = moved[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def fit(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 2500, passages: int = 16
) -> AttentionModel:
    """Fit the model on about ``sample`` labelled texts of each class.

    Of a text with more than ``passages`` passages, so many at even distances are
    learned from; scoring reads all. Equal texts count once. Null keys, null
    labels and labels without a text are left out. Without labels every text gets
    the score 0.5.
    """
    labels = labels.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{label}`").alias("__label")).dropna().dropDuplicates(["__key"])
    labels = materialise(balanced_sample(labels, "__label", "__key", sample), "label-sample")
    source = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").cast("binary").alias("__text"))
    chosen = source.join(broadcast_if_small(labels), "__key").select("__label", "__text")

    def encode(texts: list[bytes | None]) -> dict[str, pa.Array]:
        encoded, counts = encode_passages(texts)
        last = np.cumsum(counts)
        taken = [np.unique(np.linspace(b - n, b - 1, min(n, passages)).astype(int)) for b, n in zip(last, counts, strict=True)]
        hashed = [int(words.signed(words.split_words([t]).hashes).sum()) for t in texts]
        return {
            "alike": pa.array(hashed, pa.int64()),
            "encoded": pa.array([encoded[t].astype(np.float16).tobytes() for t in taken], pa.binary()),
        }

    encoded = words.map_texts(chosen, encode, "alike bigint, encoded binary").dropDuplicates(["alike"])
    rows = encoded.select("__label", "encoded").toPandas()  # sample texts of each class, passages of each
    matrices = [np.frombuffer(e, np.float16).reshape(-1, WIDTH) for e in rows["encoded"]]
    learned = np.concatenate([np.zeros((0, WIDTH), np.float16), *matrices]).astype(np.float32)
    return AttentionModel().fit(learned, np.array([len(m) for m in matrices], np.int64), rows["__label"].to_numpy(float))


def score_texts(docs: DataFrame, model: AttentionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row, keeping rows and columns.

    A column already named ``score`` gives way. Null and empty texts are one
    empty passage. Texts of any length are read whole.
    """

    def judge(texts: list[bytes | None]) -> dict[str, pa.Array]:
        return {score: pa.array(model.scores(*encode_passages(texts)).astype(float), pa.float64())}

    return words.map_texts(docs.drop(score).withColumn("__text", F.col(f"`{text}`").cast("binary")), judge, f"`{score}` double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
