"""Tokenising by words, packing, and token counts by the trie."""

import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
from tokenizers import Tokenizer

from quotewise.llm import token_counts
from quotewise.llm.packing import pack, pack_group, token_pieces
from quotewise.llm.token_counts import WordTrie, count_tokens
from quotewise.llm.tokens import tokenizer_path

# Made-up texts with odd spacing, marks, special tokens and joined characters.
TEXTS = [
    "It's  a test of WORDS123 and\x1cmore...\n\ttabs <|endoftext|>x",
    "éa ́b ΣΑΣ İ ﬁ 你好 \U0001f600!!",
    "",
    None,
    "word " * 5000,
    "x" * 3000,
]


def test_pieces_are_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    got = sorted(tuple(r) for r in token_pieces(docs).collect())
    wanted = []
    for i, t in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for n, s in enumerate(range(0, len(ids), 4096)):
            part = ids[s : s + 4096]
            wanted.append((i, n, s, len(part), zlib.crc32(part.tobytes())))
    assert got == wanted


def least_bins(lengths, capacity):
    """The fewest bins, by trying every assignment."""
    for n in range(1, len(lengths) + 1):
        for places in itertools.product(range(n), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == b) <= capacity for b in range(n)):
                return n
    return 0


def test_groups_are_packed_well():
    rng = random.Random(1)
    extra = 0
    for _ in range(40):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 7))]
        bins = pack_group(lengths, 15)
        assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
        assert all(sum(lengths[p] for p in b) <= 15 for b in bins)
        extra += len(bins) - least_bins(lengths, 15)
    assert extra <= 1
    # Longest first would take three bins; exchanges find the two that suffice.
    assert len(pack_group([4, 4, 5, 5, 5, 7], 15)) == 2


def test_sequences_have_no_gaps(spark):
    rng = random.Random(2)
    rows = [(i % 50, rng.choice([1, 5, 4096, rng.randint(1, 4095)]), None) for i in range(3000)]
    got = pack(spark.createDataFrame(rows, "doc_id long, length long, sequence_id string").drop("sequence_id")).collect()
    assert sorted((r.doc_id, r.length) for r in got) == sorted(r[:2] for r in rows)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) <= 1.01 * sum(r[1] for r in rows) / 4096
    assert pack(spark.createDataFrame([], "length long")).count() == 0


def test_trie_finds_the_best_segmentation():
    rng = random.Random(4)
    scores = {w: -rng.random() * 9 for n in (1, 2, 3) for w in map("".join, itertools.product("ab", repeat=n)) if rng.random() < 0.8}
    trie = WordTrie(scores, -12.0)

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(best(word[:-1])[0] - 12 * len(word[-1].encode()), best(word[:-1])[1] + len(word[-1].encode()))]
        ways += [(best(word[: -n])[0] + scores[word[-n:]], best(word[: -n])[1] + 1) for n in (1, 2, 3) if len(word) >= n and word[-n:] in scores]
        return max(ways, key=lambda w: (w[0], -w[1]))

    for _ in range(200):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(0, 8)))
        assert trie.insert(word) == best(word)


def test_long_words_take_little_memory(monkeypatch):
    trie = WordTrie({"▁": -1.0, "a": -2.0, "aaa": -3.0, "ab": -2.5}, -9.0)
    tracemalloc.start()
    whole = trie.count(b"a" * 100_000 + b" ab")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert whole[:2] == (2, 1 + 33_334 + 2)
    assert peak < 100_000_000
    # A full trie gives the same counts.
    monkeypatch.setattr(token_counts, "MAX_NODES", 50)
    trie.clear()
    assert trie.count(b"a" * 100_000 + b" ab") == whole


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs).collect()}
    assert got[2] == got[3] == (0, 0)
    assert got[4][0] == 5000 and got[4][1] == 5000
    assert os.environ["TOKENIZER_DIR"]
