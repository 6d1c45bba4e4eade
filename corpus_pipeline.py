"""From raw documents to token sequences for training.

Each stage reads what the one before has written, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.contamination import with_contained_items
from pitwall.llm.near_duplicates import without_near_duplicates
from pitwall.llm.packing import pack_sequences
from pitwall.llm.quality import apply_quality_rules, without_common_lines
from pitwall.llm.repeated_lines import drop_repeated_lines
from pitwall.llm.tables import read, store


def _carried(docs: DataFrame) -> DataFrame:
    """What the operators need, and all columns but the text in one, so that no name can clash."""
    return docs.select("doc_id", "text", "source", F.struct(*(c for c in docs.columns if c != "text")).alias("carried"))


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    own = {c: F.col("carried")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(own[c].alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines common on their host.

    Null and empty texts fail.  Rows that repeat are each judged.
    """
    return _like(docs, without_common_lines(apply_quality_rules(_carried(docs)).where("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep repeated lines in their first document; drop documents of which no whole line is left.

    A document that loses lines and keeps only scraps of under ten characters goes, and so
    does one without words.  Rows with one id are one document, and a null id is the last.
    """
    left = F.exists(F.split("text", "\n"), lambda line: F.length(F.trim(line)) >= 10)
    changed = drop_repeated_lines(_carried(docs))
    return _like(docs, changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & ((F.col("n_dropped") == 0) | left)))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Exactly one row stays, whatever the ids: a null id is the last, and of rows that repeat
    whole any one stays.
    """
    return _like(docs, without_near_duplicates(_carried(docs)))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    found = with_contained_items(_carried(docs), read(spark, folder, "benchmark"))
    return _like(docs, found.where("size(contained_items) = 0"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048; a null text is an end alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Workers stay for other stages, so they remember fewer words than in a job of its own.
    return pack_sequences(docs, tokenizer, end_id=1, word_by_word=True, remembered_words=300_000)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
