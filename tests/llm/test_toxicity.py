"""Restored words, and held-out accuracy on made-up insults."""

import itertools
import random
import time

import numpy as np
import pytest

from quotewise.llm.toxicity import CLASSES, FILLERS, LOOKALIKES, _CLASS, character_model, distinct_words, fit, restore, score_texts

RUDE = ["idiot", "stupid", "worthless", "pathetic"]
PLAIN = "the river runs past old stone houses and people walk along it every morning with their dogs".split()


def made_up_texts(n, seed):
    """Texts over plain words; every other one has an insult in it."""
    rng = random.Random(seed)
    for i in range(n):
        text = [rng.choice(PLAIN) for _ in range(rng.randint(8, 40))]
        if i % 2:
            text.insert(rng.randrange(len(text)), rng.choice(RUDE))
        yield i, " ".join(text), i % 2


def test_scores_disguised_words(spark):
    rows = list(made_up_texts(300, 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = character_model(docs)
    for hidden in ("1d10t", "stuuuupid", "w0r7hl3ss", "p.a.t.h.e.t.i.c"):
        assert restore(hidden, model) in RUDE
    scorer = fit(docs, labels)
    fresh = [(i, t, 7) for i, t, _ in made_up_texts(100, 2)]
    odd = [
        (1001, "the old 1d10t walks along", 0),
        (1003, "people walk with s t u p i d dogs", 0),
        (1000, None, 0),
        (1002, "", 0),
        (None, "the river runs", 0),
    ]
    got = score_texts(spark.createDataFrame(fresh + odd, "doc_id long, text string, score int"), scorer).collect()
    assert len(got) == 105
    assert all((r.score >= 0.7) == bool((r.doc_id or 0) % 2) for r in got)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scorer = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.1 for r in score_texts(docs, scorer).collect())


@pytest.mark.parametrize("text", [b"Scope " + b"." * 100_000 + b"12", b"a. " * 50_000, b"x" + b"-" * 100_000, b"a b " * 40_000 + b"..."])
def test_long_runs_of_marks_take_little_time(text):
    began = time.time()
    distinct_words(text)
    assert time.time() - began < 1


def test_spaced_out_words_are_joined():
    assert b"stupid" in distinct_words(b"so s t u p i d, s.t.u.p.i.d here")
    assert b"idiot" in distinct_words(b"an i-d-i-o-t")


def score_by_trying_all(word, model, wanted=None):
    """The best score among all readings of a word, or those that give ``wanted``."""
    best = -np.inf
    for choice in itertools.product(*[[c, *LOOKALIKES.get(c, ""), None] for c in word]):
        if wanted is not None and "".join(c for c in choice if c) != wanted:
            continue
        a = b = 26
        score, last = 0.0, ""
        for char, read in zip(word, choice, strict=True):
            if read is None:
                score -= 3.0 if char in FILLERS or last and last in char + LOOKALIKES.get(char, "") else np.inf
                continue
            code = int(_CLASS[ord(read)])
            score += model[a, b, code] + (-1.0 if read != char else 0.0 if code < 26 else -4.0)
            a, b, last = b, code, read
        best = max(best, score + model[a, b, 26])
    return best


@pytest.mark.parametrize("word", ["l1e", "b00k", "a-1", "s5s", "1.1"])
def test_restored_word_is_the_best_reading(word):
    rng = np.random.default_rng(3)
    model = np.log(rng.dirichlet(np.full(CLASSES, 0.3), (CLASSES, CLASSES)) + 1e-6)
    assert score_by_trying_all(word, model, restore(word, model)) == pytest.approx(score_by_trying_all(word, model))


def test_clashing_columns_and_no_rows(spark):
    rows = list(made_up_texts(60, 1))
    docs = spark.createDataFrame([(i, t, 5, 6.0) for i, t, _ in rows], "doc_id long, text string, total int, greatest double")
    scorer = fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    got = score_texts(docs, scorer)
    assert got.columns == ["doc_id", "text", "total", "greatest", "score"]
    assert {(r.total, r.greatest) for r in got.collect()} == {(5, 6.0)}
    assert score_texts(docs.limit(0), scorer).count() == 0
    assert fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))["weights"] == {}
