"""Gradients against differences, encodings of odd texts, held-out accuracy."""

import random

import numpy as np
import pytest

from quotewise.llm.quality import PASSAGE_BYTES, WIDTH, AttentionModel, encode_passages, fit, score_texts

PLAIN = "the river runs past old stone houses and people walk along it every morning with their dogs".split()


def prose(rng, n):
    return " ".join(rng.choice(PLAIN) for _ in range(n)).capitalize() + "."


def made_up_texts(n, seed):
    """Texts of plain sentences; in every other one, a passage is junk."""
    rng = random.Random(seed)
    for i in range(n):
        parts = [prose(rng, rng.randint(5, 200)) for _ in range(rng.randint(1, 6))]
        if i % 2:
            junk = " ".join(rng.choice(PLAIN) + rng.choice(["&&&", "%%%", "$$$"]) for _ in range(150))
            parts.insert(rng.randint(0, len(parts)), junk)
        yield i, "\n".join(parts), 1 - i % 2


def test_slopes_match_differences():
    rng = np.random.default_rng(2)
    model = AttentionModel(hidden=3, gates=2)
    model.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in model.weights.items()}
    passages = np.array([1, 4, 2])
    first, text = np.cumsum(passages) - passages, np.repeat(np.arange(3), passages)
    x, label = rng.normal(0, 1, (7, WIDTH)), np.array([0.0, 1.0, 1.0])

    def loss():
        p = 1 / (1 + np.exp(-model._forward(x, first, text)["logit"]))
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    slopes = model._slopes(x, first, text, label)
    for name, values in model.weights.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        before = values[at]
        values[at] = before + 1e-5
        above = loss()
        values[at] = before - 1e-5
        assert slopes[name][at] == pytest.approx((above - loss()) / 2e-5, rel=1e-4, abs=1e-8)
        values[at] = before


def test_every_byte_is_in_one_passage():
    texts = [None, b"", b"a", b"word " * 1000, b"x" * PASSAGE_BYTES, "é".encode() * 900, b" \n "]
    encoded, passages = encode_passages(texts)
    assert passages.tolist() == [max(1, -(-len(t or b"") // PASSAGE_BYTES)) for t in texts]
    assert np.allclose((encoded[:, :-4] ** 2).sum(axis=1), [0, 0] + [1] * (passages.sum() - 2), atol=1e-5)
    alone = np.concatenate([encode_passages([t])[0] for t in texts])
    assert np.allclose(alone[:, -4:], encoded[:, -4:])


def test_one_bad_passage_decides(spark):
    rows = list(made_up_texts(300, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"))
    fresh = [(i, t, 3, "a") for i, t, _ in made_up_texts(100, 2)]
    long = prose(random.Random(5), 200_000)
    odd = [(1000, long, 0, None), (1002, None, 0, None), (1002, None, 0, None), (1004, "", 0, None)]
    got = score_texts(spark.createDataFrame(fresh + odd, "doc_id long, text string, score int, encoded string"), model)
    assert got.columns == ["doc_id", "text", "encoded", "score"]
    rows = got.collect()
    assert len(rows) == 104 and all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.doc_id < 1002]
    assert np.mean(judged) > 0.97


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_texts(docs, fit(docs, none)).collect()] == [0.5] * 3
    assert score_texts(docs.limit(0), fit(docs.limit(0), none)).count() == 0
    one_class = fit(docs, spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id long, quality int"))
    assert all(r.score > 0.5 for r in score_texts(docs, one_class).collect())
