"""Repeated strings against looking at every string of every text."""

import random
from collections import Counter

import numpy as np
import pytest

from quotewise.llm import repeats
from quotewise.llm.repeats import remove_repeats


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        yield len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)


@pytest.mark.parametrize("max_shapes", [repeats.MAX_SHAPES, 2])
def test_removal_matches_a_plain_search(spark, monkeypatch, max_shapes):
    monkeypatch.setattr(repeats, "MAX_SHAPES", max_shapes)
    # Made-up texts over few letters, with shared passages cut at any place.
    rng = random.Random(11)
    say = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [say(rng.randint(20, 90)) for _ in range(8)]
    texts = []
    for _ in range(80):
        p = rng.choice(passages)
        low = rng.randint(0, 12)
        texts.append(say(rng.randint(0, 40)) + p[low : len(p) - rng.randint(0, 12)] + say(rng.randint(0, 40)))
    texts += [None, "", "ab" * 40, "a" * 60, texts[0], texts[0], passages[0][:24], passages[1][:23]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ranges int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length=24).collect())
    assert got == [(i, *w) for i, w in enumerate(plain(texts, 24))]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repetitive_text_stays_small():
    every_anchor = np.full(1 << repeats.BITMAP_WIDTH - 3, 255, np.uint8)
    assert len(repeats._around(b" " * 300_000, 400, every_anchor)) == 1
    assert len(repeats._around(b"ab c" * 50_000, 400, every_anchor)) <= 3
