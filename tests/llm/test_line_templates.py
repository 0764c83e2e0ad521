"""Recurring lines go, copies of one document keep theirs."""

import random

from quotewise.llm.line_templates import _hard_to_cover, drop_recurring_lines


def sayer(seed):
    """A function that makes up texts of n random words."""
    rng = random.Random(seed)
    return lambda n: " ".join("w" + "".join(chr(97 + rng.randrange(26)) for _ in range(4)) for _ in range(n))


def kept_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_templates_across_documents(spark):
    # Made-up pages: a notice with changing fields in unrelated texts, and many
    # copies of one text that has no such line.
    rng = random.Random(9)
    say = lambda n: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    names = ["ann", "bob", "cleo", "dan", "eve", "fay", "gus", "hal"]
    docs = [(i, f"{say(150)}\nposted on page {i} by {names[i]} for all readers\n\n{say(120)}") for i in range(8)]
    copied = f"{say(25)}\n{say(12)}\n{say(9)}"
    docs += [(100 + i, copied if i % 2 else copied + f" {say(1)}") for i in range(30)]
    docs += [(200, None), (201, ""), (None, "posted on page 3 by ann for all readers"), (202, "\n\n")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_dropped string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(table).collect()}
    for key, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.startswith("posted on")]
        wanted = text if len(kept) == len(lines) else "\n".join(kept)
        assert got[key] == (wanted, len(lines) - len(kept)), key
    assert drop_recurring_lines(table.limit(0)).count() == 0


def test_short_lines_recur_word_for_word(spark):
    # Made-up pages; the last two lines of each differ in a word or a number.
    say = sayer(1)
    pages = [(say(60), f"Written by {say(1)}\nPage {i}") for i in range(6)]
    texts = [f"All rights reserved.\n{body}\nMore\nRead on\n{end}" for body, end in pages]
    assert kept_texts(spark, texts) == [f"{body}\n{end}" for body, end in pages]
    assert kept_texts(spark, texts[:4]) == texts[:4]


def test_near_copies_count_as_one_document(spark):
    # Made-up pages, each with near copies that differ in some words.
    say = sayer(2)
    bodies = []
    for _ in range(6):
        body = say(150).split()
        bodies += [" ".join(body)] + [" ".join([*body[:at], say(1), *body[at + 1 : -5], say(5)]) for at in (20, 70, 110)]
    texts = [f"{body}\nSubscribe to our weekly letter" for body in bodies]
    assert kept_texts(spark, texts) == bodies
    assert kept_texts(spark, texts[:16]) == texts[:16]


def test_documents_of_one_line(spark):
    # Made-up log messages that differ only in their numbers, some with a word more.
    texts = [f"request {i} took {i * 7} ms in the cache" + "\nretried" * (i % 2) for i in range(6)]
    assert kept_texts(spark, texts) == ["", "retried"] * 3
    assert kept_texts(spark, texts[:4] + texts[:4]) == texts[:4] + texts[:4]


def test_copies_are_settled_without_listing_their_links(spark):
    # Made-up samples: many near copies of two documents, and six unrelated ones.
    near = [(1, 1, [i % 2 * 100 + j if j != i % 8 else 1000 + i for j in range(8)], i) for i in range(60)]
    apart = [(1, 2, [i * 10 + j for j in range(8)], 100 + i) for i in range(6)]
    nodes = spark.createDataFrame(near + apart, "leaf long, template long, samples array<long>, drawn long")
    assert {r.drawn for r in _hard_to_cover(nodes, 5).collect()} == {r[3] for r in apart}
    assert {r.drawn for r in _hard_to_cover(nodes, 2).collect()} == {r[3] for r in near + apart}
    assert _hard_to_cover(nodes, 7).isEmpty()
