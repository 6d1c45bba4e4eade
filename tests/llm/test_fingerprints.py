"""Fingerprints and their links against a plain version and all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pitwall.llm import fingerprints
from pitwall.llm.fingerprints import fingerprint, fingerprint_groups


def plain_fingerprint(text, width):
    words = [w for w in re.split("[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    root = list(range(len(ids)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    return [min((x for x, r in zip(ids, root, strict=True) if r == own and x is not None), default=None) for own in root]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    vocabulary = [f"Wörd{i}" if i % 5 else f"W{i}" for i in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 300))) for _ in range(80)]
    for text in texts[:30]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text.upper(), " \n".join(words), f"{text}\tmore"]
    texts += ["", None, "\x0b", "one", "ONE", "one two", "a b c " * 30_000]
    return [*enumerate(texts), (None, texts[0]), (None, "alone and without an id"), (3, texts[4]), (3, texts[3])]


def test_components_are_those_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id long, print string").repartition(5)
    for width in (3, 5):
        prints = [plain_fingerprint(text, width) for _, text in rows]
        want = Counter(zip((r[0] for r in rows), prints, plain_components([r[0] for r in rows], prints), strict=True))
        got = fingerprint_groups(docs, width=width, part=4).collect()
        assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == want
    assert fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part", [5, 4096])
def test_every_link_between_near_values_is_found(spark, part):
    draw = random.Random(9)
    centres = [draw.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    near = [c ^ sum(1 << k for k in draw.sample(range(64), draw.randint(0, 6))) for c in centres for _ in range(12)]
    half = [centres[0] ^ sum(1 << k for k in draw.sample(range(32), draw.randint(0, 5))) for _ in range(60)]  # one half in common
    values = list(dict.fromkeys(near + half))
    given = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "print long").repartition(6)
    met = fingerprints._dealt(fingerprints._lookups(given), part).repartition("half", "part").sortWithinPartitions("half", "part", "asks", "print")
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in met.mapInArrow(fingerprints._links, "a long, b long").collect():
        a, b = a % 2**64, b % 2**64
        assert (a ^ b).bit_count() <= 3
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    groups = {}
    for i, v in enumerate(values):
        groups.setdefault(find(v), []).append(i)
    want = {}
    for i, c in enumerate(plain_components(list(range(len(values))), values)):
        want.setdefault(c, []).append(i)
    assert sorted(groups.values()) == sorted(want.values())


def test_fingerprints_do_not_depend_on_pieces():
    text = ("Some words d'été and\n\n\tmore 漢字 " * 9).encode()
    assert {fingerprint(text, 3, most) for most in (1, 3, 50, 10_000)} == {plain_fingerprint(text.decode(), 3)}
    assert np.uint64(fingerprint(b"", 3)) == 0
