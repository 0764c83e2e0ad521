"""Near-duplicate groups against comparing all pairs."""

import random

import pytest

from quotewise.llm import near_duplicates as nd


def plain_components(docs, n, percent):
    sets = []
    for _, t in docs:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both * 100 >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for (k, _), r in zip(docs, root):
        smallest[r] = min(k, smallest.get(r, k))
    return sorted((k, len(s), smallest[r]) for (k, _), s, r in zip(docs, sets, root))


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 4000])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    # Made-up texts: families of copies with a few words changed, and odd rows.
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    rng = random.Random(7)
    docs = []
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 5, 60, 200]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = [w if rng.random() > 0.02 else f"x{rng.randrange(3000)}" for w in base]
            docs.append((len(docs) * 7 % 1009, " ".join(copy)))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, docs[0][1].upper()), (2004, "one"), (2005, "one"), (2006, docs[0][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, node string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(table).collect())
    assert got == plain_components(docs, 3, 85)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (2, "a  b c d e F", 2), (5, None, 3), (None, "x", 4)], "doc_id long, text string, node int")
    assert sorted(r.node for r in nd.drop_near_duplicates(docs).collect()) == [2, 3, 4]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "other words"), (3, "not like them"), (4, None), (None, "no key")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    got = [tuple(r) for r in nd.drop_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(rows[:1] + rows[2:], key=str)
