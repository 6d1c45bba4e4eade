"""Ranks of documents against a plain version of the score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from pitwall.llm.ranked_search import SharedSums, rank_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranks(docs, items, top):
    held = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    held = [(doc, c) for doc, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = []
    for item, text in set(items):
        scored = []
        for doc, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


def test_ranks_are_those_of_the_plain_score(spark):
    draw = random.Random(8)
    vocabulary = [f"{x}{i}" for i in range(90) for x in ("a", "É", "x7", "漢字")]
    weights = [1 / (1 + i) for i in range(len(vocabulary))]

    def text(n):
        return draw.choice(["", "-", "\u0085"]).join(f"{w}{draw.choice([' ', ', ', '_', chr(0)])}" for w in draw.choices(vocabulary, weights, k=n))

    docs = [(i, text(draw.randint(1, 120))) for i in range(300)]
    docs += [(1000 + i, docs[5][1].upper()) for i in range(40)]  # ties
    docs += [(5, docs[5][1]), (5, "a0"), (None, docs[6][1]), (900, None), (901, ""), (902, "--- !"), (903, "a0 " * 20_000)]
    items = [(i, text(draw.randint(1, 40))) for i in range(30)]
    items += [(1, "nowhere"), (2, None), (3, ""), items[4], items[4], (6, items[4][1]), (None, "a1 a1 É2")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item long, score string").repartition(7)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for top in (20, 3):
        got = [tuple(r) for r in rank_documents(frame, asked, top=top).collect()]
        assert sorted(got, key=repr) == plain_ranks(docs, items, top)
    assert rank_documents(frame.limit(0), asked).count() == 0
    assert rank_documents(frame, asked.limit(0)).count() == 0


def test_terms_do_not_depend_on_pieces():
    text = "Some words, d'été and 漢字x7 at_the end" * 5
    for most in (1, 2, 7, 1000):
        assert [t.decode() for piece in terms(text.encode(), most) for t in piece] == plain_terms(text)


def test_shared_sums_save_additions():
    draw = random.Random(2)
    shared = [f"s{i}".encode() for i in range(20)]
    items = [shared + [f"{i}-{draw.randrange(50)}".encode() for _ in range(5)] + shared[:2] for i in range(50)]
    sums = SharedSums([*items, []])
    value = np.zeros((sums.size, 3), np.int64)
    value[: len(sums.vocabulary)] = np.arange(3 * len(sums.vocabulary)).reshape(-1, 3)
    want = [sum(value[sums.vocabulary[t]] for t in item).tolist() for item in items]
    assert sums.add_up(value).tolist() == want
    assert sum(len(left) for left, _ in sums.rounds) + sum(map(len, sums.items)) < sum(map(len, items)) / 3
