"""Recall against brute force; exact round trips of shards."""

import numpy as np
import pytest

from quotewise.llm import nearest as nn
from quotewise.llm.shards import permute, read_shards, write_shards
from quotewise.llm.tokens import tokenizer_path, word_ids


@pytest.mark.parametrize("block", [nn.BLOCK_VECTORS, 700])
def test_recall(spark, monkeypatch, block):
    monkeypatch.setattr(nn, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    v = centres[rng.integers(30, size=2000)] + 0.4 * rng.normal(size=(2000, 24))
    v[100:160] = v[100]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nn.nearest(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert sorted(got) == list(range(0, 2000, 20))
    hits = 0
    for q, found in got.items():
        best = sorted((-s, i) for i, s in enumerate(v @ v[q]) if i != q)[:20]
        assert sorted(found) == list(range(1, 21))
        hits += len({i for _, i in best} & set(found.values()))
    assert hits >= 0.9 * 20 * len(got)
    assert nn.nearest(table.limit(0), table).count() == 0


def test_permutation():
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(permute(np.arange(n), n, 3)) == list(range(n))
    assert list(permute(np.arange(99), 99, 3)) != list(permute(np.arange(99), 99, 4))


def test_shards_hold_all_tokens(spark, tmp_path):
    texts = ["one two three " * i for i in range(60)] + [None, "", "é \x1c ßx"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, slot int").repartition(3).cache()
    total = write_shards(docs, str(tmp_path / "a"), length=32, per_shard=10)
    rows = sorted(tuple(r) for r in read_shards(spark, str(tmp_path / "a"), length=32, per_shard=10).collect())
    assert [r[0] for r in rows] == list(range(total))
    assert all(r[2] == r[0] % 10 * 66 and r[1] == r[0] // 10 and len(r[3]) == 64 for r in rows)
    ids = np.concatenate([np.frombuffer(r[3], "<u2") for r in rows])
    wanted = np.frombuffer(b"".join(map(word_ids(tokenizer_path()).encode, [(t or "").encode() for t in texts])), "<u4")
    assert np.array_equal(np.sort(ids[ids != 1]), np.sort(wanted[wanted != 1]))


def test_ties_go_to_the_smallest_keys(spark):
    # 600 directions at the same angle to the query, keys in no order.
    rng = np.random.default_rng(2)
    keys = rng.permutation(600) + 1
    rows = [(0, [1.0] + [0.0] * 600)] + [(int(k), [0.5] + [float(i == j) for j in range(600)]) for i, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nn.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21))


def test_slots_follow_the_permutation(spark, tmp_path):
    docs = spark.createDataFrame([(f"{i} " * 8,) for i in range(40)], "text string").coalesce(1)
    total = write_shards(docs, str(tmp_path / "b"), length=9, per_shard=7, key=5)
    encode = word_ids(tokenizer_path()).encode
    run = np.concatenate([np.frombuffer(encode(f"{i} ".encode() * 8) + b"\1\0\0\0", "<u4") for i in range(40)])
    run = np.append(run, np.ones(-len(run) % 9, np.uint32)).reshape(-1, 9)
    placed = {int(slot): run[n].tolist() for n, slot in enumerate(permute(np.arange(len(run)), len(run), 5))}
    rows = read_shards(spark, str(tmp_path / "b"), length=9, per_shard=7).collect()
    assert {r.slot: np.frombuffer(r.ids, "<u2").tolist() for r in rows} == placed and total == len(run)


def test_no_texts_and_large_vocabularies(spark, tmp_path):
    none = spark.createDataFrame([], "text string")
    assert write_shards(none, str(tmp_path / "none")) == 0
    assert read_shards(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(Exception, match="does not fit 16 bits"):
        write_shards(spark.createDataFrame([("a",)], "text string"), str(tmp_path / "large"), end_id=70_000)
