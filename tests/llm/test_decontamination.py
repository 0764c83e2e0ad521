"""Passages found by the prefix-filtered join against a plain search."""

import random
import re

import pytest

from quotewise.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, named = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for s in range(len(doc) - n + 1):
                if doc[s : s + n] == w[i : i + n]:
                    hit.update(range(s, s + n))
                    named.add(str(item))
    return len(doc), len(hit), sorted(named)


@pytest.fixture(scope="module")
def tables():
    # Sentences over a few made-up words, so that passages recur by chance too.
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["Ba", "ñu", "ci", "do", "e-f"]) for _ in range(n))
    items = [(i, say(rng.randint(1, 30))) for i in range(12)] + [(12, None), (13, ""), (14, "ba ba ba ba ba ba ba ba ba ba ba ba"), (15, "Ba")]
    docs = [(i, say(rng.randint(0, 60)) + " " + rng.choice(items)[1].__str__() + "! " + say(9)) for i in range(40)]
    docs += [(40, None), (41, ""), (3, "..."), (None, items[3][1]), (42, "ba " * 500), (42, "ba " * 500)]
    return docs, items


def test_windows_match_a_plain_search(spark, tables):
    docs, items = tables
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, items int")
    i = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_passages(d, i).collect()), key=str)
    assert got == sorted(((k, *plain(t, items, 10)) for k, t in docs), key=str)


def test_share_of_an_item_is_enough(spark):
    item = " ".join(f"w{chr(97 + i)}" for i in range(26))
    edited = item.replace("wz", "other")
    half = " ".join(item.split()[:12])
    spread = " filler filler filler filler filler filler filler filler filler ".join([half, " ".join(item.split()[12:])])
    d = spark.createDataFrame([(1, f"x {edited} y"), (2, half), (3, spread), (4, None)], "doc_id long, text string")
    i = spark.createDataFrame([("a", item)], "item_id string, text string")
    got = {r.doc_id: r.contaminated for r in find_passages(d, i, window=None, share=0.8).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_empty_tables(spark):
    d = spark.createDataFrame([], "doc_id long, text string")
    i = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(d, i).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in find_passages(one, i).collect()] == [(1, 2, 0, [], False)]


def test_items_without_a_key_are_found_but_not_named(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {text} it ends")], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), ("b", f"{text} it"), ("a", text)], "item_id string, text string")
    found = find_passages(docs, items).first()
    assert (found["items"], found.n_hit) == (["a", "b"], 11)
