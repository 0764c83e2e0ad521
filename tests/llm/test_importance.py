"""Hashes against zlib, and weights, scores and ranks against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quotewise.llm.importance import REACH, crc32_of_spans, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_hashes_of_spans_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 300_000).astype(np.uint8)
    length = np.concatenate([np.arange(1, 4 * REACH + 3), rng.integers(1, 70, 500), [10_000, 200_000]])
    start = np.array([rng.integers(0, len(data) - n + 1) for n in length])
    wanted = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, length, strict=True)]
    assert crc32_of_spans(data, start, start + length).tolist() == wanted


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = WORD.findall(lowered)
    return len(w), [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def plain_version(docs, target, longest, buckets, percent, min_words, seed):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])

    s, t = count(d[1] for d in docs), count(target)
    total, wanted = sum(s.values()), sum(t.values())
    rows = []
    for key, text in docs:
        n_words, found = features(text, longest)
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets))))
            for b in (zlib.crc32(f.encode()) % buckets for f in found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((key, n_words, len(found), weight, score))
    best = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = {r: i + 1 for i, r in enumerate(best[: len(best) * percent // 100])}
    return sorted(((*r, drawn.get(r)) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_a_plain_version(spark, longest):
    rng = random.Random(longest)
    parts = ["The", "river", "RUNS", "past", "old-stone", "houses,", "é", "Élan", "7", "\n", "...", "x" * 150, "ß" * 40]
    docs = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "river " * 30_000), (None, "old river " * 9)]
    target = ["The old river", "past houses", None, ""]
    options = {"longest": longest, "buckets": 50, "percent": 30, "min_words": 5, "seed": 7}
    got = resample(
        spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, rank string, count int"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        **options,
    )
    assert got.columns == ["doc_id", "count", "n_words", "n_features", "weight", "score", "rank"]
    rows = [(r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()]
    assert sorted(rows, key=str) == plain_version(docs, target, **options)


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "the old river runs past")
    docs = spark.createDataFrame([row] * 10, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = resample(docs, none, percent=50, min_words=2).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0] * 5 + [1, 2, 3, 4, 5]
    assert resample(docs.limit(0), none).count() == 0
