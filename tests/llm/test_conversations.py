"""The tree of common beginnings against one built from all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from quotewise.llm.conversations import TernaryTree, medians_first, shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, ids int, least string"


def plain_tree(turns, extra=()):
    lists = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            lists[conv].append((-1 if turn is None else turn, role or "", text or ""))
    lists.update({c: [] for c in extra if c not in lists})
    members = defaultdict(set)
    ends = defaultdict(set)
    for conv, said in lists.items():
        said = tuple(t[1:] for t in sorted(said))
        ends[said].add(conv)
        for d in range(len(said) + 1):
            members[said[:d]].add(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        joined = ",".join(map(str, sorted(ends[node]))) if node in ends else ""
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
            hashlib.sha256(joined.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def tree(spark, turns, **options):
    return sorted(map(tuple, shared_prefixes(spark.createDataFrame(turns, SCHEMA), **options).collect()), key=str)


def made_up_turns(rng, n):
    """Made-up conversations over few texts, so that many begin alike."""
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 3, 3, 9])):
            yield conv, turn, rng.choice(["user", "user", None]), rng.choice(["Hi", "Hi", "é", "", None, "go on"]), 1, "x"


def test_matches_a_plain_tree(spark):
    turns = list(made_up_turns(random.Random(1), 120))
    turns += [(500, None, "user", "Hi", 1, "x"), (500, 0, "", "Hi", 1, "x"), (None, 0, "user", "Hi", 1, "x")]
    more = spark.createDataFrame([(i,) for i in (3, 700, 701, 701, None)], "conv_id long")
    assert tree(spark, turns, conversations=more) == plain_tree(turns, (700, 701))


@pytest.mark.parametrize("turns_a_shard", [1, 40])
def test_shards_that_share_nodes(spark, turns_a_shard):
    turns = list(made_up_turns(random.Random(2), 150))
    turns += [(1000 + i, t, "user", "same", 1, "x") for i in range(60) for t in range(3)]
    turns += [(2000, t, "user", f"long {t}", 1, "x") for t in range(300)]
    assert tree(spark, turns, shard_turns=turns_a_shard) == plain_tree(turns)


def test_empty_table_and_one_turn(spark):
    assert tree(spark, []) == []
    assert tree(spark, [(7, None, None, None, 1, "x")]) == plain_tree([(7, None, None, None)])


def test_medians_keep_the_search_short():
    assert list(medians_first(5)) == [2, 1, 4, 0, 3]
    grown = TernaryTree()
    for i in medians_first(1023):
        grown.insert([i], [1])

    def height(node):
        return 0 if node < 0 else 1 + max(height(grown.low[node]), height(grown.high[node]))

    assert height(grown.below[0]) == 10
