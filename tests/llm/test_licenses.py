"""License spans against a plain search, and notices with changed words."""

import random
import re

from quotewise.llm.licenses import NOTICES, PHRASES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["GNU", "General Public", "License", "Apache-License", "CC BY", "cc", "by", "mit", "é", "public"]
    docs = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 90)))) for i in range(60)]
    docs += [(60, None), (61, ""), (61, ""), (None, "CC BY " * 300)]
    got = []
    for r in find_licenses(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string")).collect():
        got.append((r.doc_id, r.n_words, sorted((s.first_word, s.template) for s in r.spans if s.exact)))
    wanted = []
    for key, text in docs:
        w = WORD.findall((text or "").lower())
        places = [(i, p) for p in PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        wanted.append((key, len(w), sorted(places)))
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_notice_with_changed_words(spark):
    notice = next(iter(NOTICES)).split()
    changed = " ".join(["start", *notice[:6], "absolutely", *notice[6:15], *notice[16:], "end"])
    shuffled = " ".join(sorted(notice))
    docs = spark.createDataFrame([(1, changed), (2, shuffled), (3, " ".join(notice[:6]))], "doc_id long, text string")
    got = {r.doc_id: [(s.label, s.first_word) for s in r.spans] for r in find_licenses(docs).collect()}
    assert got == {1: [("mit", 1)], 2: [], 3: []}


def test_notices_in_a_row(spark):
    texts = ["All rights reserved. " * 4, "CC BY-NC, " * 3, "GNU Lesser General Public Licence. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sorted((s.label, s.first_word) for s in r.spans if not s.exact) for r in find_licenses(docs).collect()}
    assert got == {
        0: [("all-rights-reserved", i) for i in (0, 3, 6, 9)],
        1: [("cc-by-nc", i) for i in (0, 3, 6)],
        2: [("lgpl", i) for i in (0, 5, 10)],
    }


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
