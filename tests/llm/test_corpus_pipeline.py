"""Stages of the corpus pipeline on invented rows with repeated ids, null ids and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

CLASHING = ["_key_a", "_key_b", "common_lines", "depleted", "_host", "kept", "_words", "n_words", "keep", "n_lines", "n_dropped", "_more",
            "contained_items", "carried", "id", "rows", "stays", "root"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)

    def text(n):
        return "\n".join(" ".join(f"v{draw.randrange(9999)}" for _ in range(20)) for _ in range(n))

    copied, alone = text(12), [text(12) for _ in range(6)]
    near = copied.replace(" ", " new ", 1)
    out = [(1, copied), (2, near), (2, alone[0]), (None, copied), (None, near), (None, alone[1])]
    out += [(3, alone[2])] * 3 + [(4, alone[3]), (5, None), (5, ""), (6, alone[4] + "\n" + "word " * 40_000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    names = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, "host", len(r[1] or ""), *CLASHING) for r in rows], names).repartition(4)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_columns_of_any_name_stay_as_they_are(spark, docs, roots, name, stage):
    out = stage(spark, docs, roots["sf0.001"])
    assert out.dtypes == docs.dtypes
    found = out.collect()
    assert found and all([r[c] for c in CLASHING] == CLASHING and r["n_chars"] in (len(r["text"] or ""), None) for r in found)
    assert stage(spark, docs.limit(0), roots["sf0.001"]).count() == 0


def test_one_row_of_each_group_stays(spark, docs, rows, roots):
    left = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.near_duplicates(spark, docs, roots["sf0.001"]).collect())
    gone = [rows[1], rows[3], rows[4], rows[6], rows[7]]
    assert left == Counter(rows) - Counter(gone)


def test_scraps_of_repeated_documents_go(spark, roots):
    line = "a line that both of these documents have"
    docs = spark.createDataFrame([(1, line, "s"), (2, f"{line}\nend", "s"), (3, "short", "s")], "doc_id long, text string, source string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.line_dedup(spark, docs, roots["sf0.001"]).collect()) == [1, 3]
