"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives
from pitwall.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, id long, row string, block int"


def plain(rows, positives=5, negatives=10):
    held = []
    for vec_id, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            held.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    out = []
    for a, anchor in enumerate(held):
        if anchor[0] is None or anchor[0] % 10:
            continue
        scored = []
        for i, other in enumerate(held):
            if i != a and len(other[2]) == len(anchor[2]):
                scored.append((-sum(x * y for x, y in zip(anchor[2], other[2], strict=True)), other[0] is None, other[0] or 0, other))
        scored.sort(key=lambda x: x[:3])
        for p, *_, positive in [x for x in scored if x[3][1] == anchor[1]][:positives]:
            fit = [x for x in scored if x[3][1] != anchor[1] and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            out += [(anchor[0], positive[0], rank, x[3][0], -p, -x[0]) for rank, x in enumerate(fit, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_rows", [1 << 15, 60])
def test_negatives_are_those_of_a_full_search(spark, block_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    centres = [[draw.gauss(0, 0.2) for _ in range(20)] for _ in range(6)]
    rows = []
    for i in range(400):
        centre = draw.choice(centres)
        rows.append((i, draw.choice("abc"), [round(x + draw.gauss(0, 0.1), 2) for x in centre]))
    rows += [(1000 + i, draw.choice("abc"), rows[10][2]) for i in range(40)]  # ties
    rows += [(2000, None, rows[0][2]), (2010, "a", None), (2020, "a", [None, *rows[0][2][1:]]), (2030, "b", [float("nan")] * 20)]
    rows += [(2040, "b", [float("inf")] * 20), (None, "a", rows[20][2]), (2050, "a", []), (2060, "b", []), (2070, "a", [0.5]), (2080, "b", [0.25])]
    rows += [(2071, "a", [0.5]), (2090, "alone", rows[3][2]), (2100, "a", [0.0] * 20)]
    given = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA).repartition(5)
    # The table's floats are single; the plain search must see the same values.
    rows = [tuple(r) for r in given.select("vec_id", "label", "embedding").collect()]
    got = sorted((tuple(r) for r in mine_hard_negatives(given, F.col("vec_id") % 10 == 0).collect()), key=repr)
    assert len(got) > 1000 and got == plain(rows)
    assert mine_hard_negatives(given.limit(0), F.lit(True)).count() == 0


def test_a_repeated_id_is_another_row(spark):
    rows = [(1, "a", [1.0]), (1, "a", [1.0]), (2, "b", [0.5]), (2, "b", [0.5])]
    given = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>")
    got = sorted(map(tuple, mine_hard_negatives(given, F.col("vec_id") == 1).collect()))
    assert got == sorted([(1, 1, rank, 2, 65536, 32768) for rank in (1, 2)] * 2)
