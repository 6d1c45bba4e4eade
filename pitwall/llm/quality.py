"""Quality rules for documents, with the lines that a host puts on its pages.

Menus, notices and banners repeat on many pages of one host.  So normalised lines are
hashed and counted by the different documents of the host that have them.  A line is
taken for boilerplate if a fair share of the host's documents have it.  A menu on a few
pages of a large host is found too, as its lines recur side by side, which unrelated
lines hardly do.  Both limits grow with the host, so its size doesn't decide what is
rejected.  Documents that consist of little else go, as do those that are short or
repeat themselves.  Copies of one text also share their lines, but
those lines are content: exact copies count once, and of near copies that would all be
rejected one stays.  Everything here is built from Spark's own
functions; texts are shuffled only where the caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.key_filter import split_by_partner
from pitwall.llm.tables import ROW_KEY, read, store, with_row_key

_GAP = r"[\x20\x09-\x0D]+"
_GAP_CHARACTERS = " \t\n\x0b\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _GAP), "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line, F.lit(_GAP_CHARACTERS))))


def _windows(words: str) -> Column:
    """Hashes of all places in an array column; the last two windows are incomplete."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def with_text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts in ``MEASURES``; they replace columns of those names.

    n_repeat_words counts the words in windows of three that occur twice or more in the
    text.  A null text has none of anything.
    """
    docs = docs.drop(*MEASURES)
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_GAP_CHARACTERS)) != "")
    # Each step is a column of its own, as the next one refers to it for every element.
    steps = docs.withColumns({"_words": _words(text), "_lines": lines})
    steps = steps.withColumn("_windows", F.slice(_windows("_words"), 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = steps.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    repeated = F.filter(
        "_placed", lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"]) | (x["h"] == F.get("_placed", i + 1)["h"])
    )
    steps = steps.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    new_words = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.get("_repeated", i + 1) - at))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    # As a generator's output, measures are computed before any filter on them.  Spark would
    # otherwise push the filter below the steps and repeat each step for every word.
    return steps.select(*docs.columns, F.inline(F.array(F.struct(*(x.cast("long").alias(n) for n, x in measures.items())))))


def common_lines(docs: DataFrame, few_documents: int = 3, line_percent: float = 5.0, pair_percent: float = 0.01) -> DataFrame:
    """Lines, as host and line hashes, that too many documents of one host have.

    ``docs`` has host and text.  A line is common on more than ``few_documents`` plus
    ``line_percent`` in 100 of the host's documents.  Two lines that follow each other are
    both common if more than ``few_documents`` plus ``pair_percent`` in 100 have them so.
    Blank lines don't count.  A null host is a host; documents of one host with the same
    lines count once.
    """
    hashes = F.array_remove(F.transform(F.split("text", "\n"), _line_hash), F.xxhash64(F.lit("")))
    distinct = docs.select(F.xxhash64("host").alias("host"), hashes.alias("lines")).distinct()
    pairs = F.sort_array(F.transform("lines", lambda x, i: F.struct(x.alias("line"), F.get("lines", i + 1).alias("next"))))
    # A pair without a second line counts the first one; one without any counts the documents.
    paired = distinct.select("host", "lines", pairs.alias("pairs"))
    new = F.filter("pairs", lambda x, i: x["next"].isNotNull() & ~x.eqNullSafe(F.get("pairs", i - 1)))
    alone = F.transform(F.array_distinct("lines"), lambda x: F.struct(x.alias("line"), F.lit(None).cast("long").alias("next")))
    document = F.array(F.struct(F.lit(None).cast("long").alias("line"), F.lit(None).cast("long").alias("next")))
    counted = paired.select("host", F.inline(F.concat(new, alone, document))).groupBy("host", "line", "next").count()
    frequent = store(counted.where((F.col("count") > few_documents) | F.col("line").isNull()))
    sizes = frequent.where("line is null").select("host", F.col("count").alias("documents"))
    percent = F.when(F.col("next").isNull(), line_percent).otherwise(pair_percent)
    common = frequent.where("line is not null").join(sizes, "host").where(F.col("count") > few_documents + percent / 100 * F.col("documents"))
    return common.select("host", F.explode(F.array_compact(F.array("line", "next"))).alias("line")).distinct()


def _last_copies(texts: DataFrame, lost: DataFrame, least_alike_percent: int = 85) -> DataFrame:
    """Texts, as host and copy, that stand for near copies which would all be rejected.

    A menu is also found on pages with content of their own.  Where every document with
    a common line is depleted, its longest holder is compared with another one: if they
    agree in ``least_alike_percent`` in 100 of their windows of three words, the line is
    content of near copies.  The holder stays if most of its windows are in such lines,
    so a few words repeated many times don't save a page.
    """
    holders = lost.select("host", "copy", "length", "depleted", F.explode(F.array_distinct("_found.line")).alias("line"))
    gone = holders.groupBy("host", "line").agg(
        F.bool_and("depleted").alias("gone"), F.max(F.struct("length", "copy"))["copy"].alias("copy"),
        F.min("copy").alias("least"), F.max("copy").alias("greatest"),
    ).where("gone")
    other = F.when(F.col("least") == F.col("copy"), F.col("greatest")).otherwise(F.col("least"))
    pairs = store(gone.select("host", "copy", other.alias("other")).distinct())
    wanted = store(
        pairs.select("host", F.explode(F.array("copy", "other")).alias("copy")).distinct()
        .join(lost.select("host", "copy", F.array_sort(F.array_distinct("_found.line")).alias("common_lines")).distinct(), ["host", "copy"])
    )
    found = texts.select(F.xxhash64("host").alias("host"), F.xxhash64("text").alias("copy"), "text").join(wanted, ["host", "copy"])
    words = found.withColumn("_all", _words(F.col("text")))
    words = without_common_lines(words).withColumn("_own", _words(F.col("text")))
    sets = store(words.select(
        "host", "copy", F.array_distinct(_windows("_all")).alias("windows"), F.size(F.array_distinct(_windows("_own"))).alias("own")
    ).distinct())
    others = sets.select("host", F.col("copy").alias("other"), F.col("windows").alias("_other"))
    alike = 100 * F.size(F.array_intersect("windows", "_other")) >= least_alike_percent * F.size(F.array_union("windows", "_other"))
    return pairs.join(sets.where(2 * F.col("own") < F.size("windows")), ["host", "copy"]).join(others, ["host", "other"]).where(alike).select("host", "copy").distinct()


def apply_quality_rules(
    docs: DataFrame, host_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
    least_words: int = 50, most_repeated_percent: int = 50, few_documents: int = 3, line_percent: float = 5.0,
    pair_percent: float = 0.01, least_left_percent: int = 30,
) -> DataFrame:
    """Add the measures, base_failed, common_lines and kept to each document.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated_percent``
    in 100 of them in repeated windows.  common_lines: hashes of the document's lines
    that are common on its host by the limits of ``common_lines``, for ``without_common_lines``.  kept is false if
    base_failed, or if under ``least_left_percent`` in 100 of the characters are left
    without those lines.  Where that rejects all near copies of a text, one stays and
    keeps its lines.  Null and empty texts fail.  New columns replace those of
    their names; rows that repeat are each judged.
    """
    docs = docs.drop("base_failed", "common_lines", "kept", *ROW_KEY)
    keyed = with_row_key(docs, id_column, text_column)
    texts = keyed.select(*ROW_KEY, F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    common = store(common_lines(texts, few_documents, line_percent, pair_percent))
    line = F.posexplode(F.transform(F.split("text", "\n"), lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("n"))))
    found = texts.select(
        *ROW_KEY, F.xxhash64("host").alias("host"), F.xxhash64("text").alias("copy"), F.length("text").alias("length"), line.alias("at", "x")
    ).select(*ROW_KEY, "host", "copy", "length", "at", "x.*")
    # Rows that repeat share a key, so each place counts once.
    lost = found.join(common, ["host", "line"]).groupBy(*ROW_KEY, "host", "copy", "length").agg(F.collect_set(F.struct("at", "line", "n")).alias("_found"))
    left = F.col("length") - F.aggregate("_found.n", F.lit(0), lambda a, b: a + b)
    lost = store(lost.withColumn("depleted", 100 * left < least_left_percent * F.col("length")))
    key = [*ROW_KEY, "_host"]
    # Most documents have no common line, so their texts stay where they are.
    some, none = split_by_partner(keyed.withColumn("_host", F.xxhash64(host_column)), lost.withColumnRenamed("host", "_host"), key)
    lost = lost.join(_last_copies(texts, lost), ["host", "copy"], "left_anti").select(*ROW_KEY, F.col("host").alias("_host"), "_found", "depleted")
    measured = with_text_measures(some, text_column).join(lost, key, "left").unionByName(with_text_measures(none, text_column), allowMissingColumns=True)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return measured.withColumns({
        "base_failed": failed,
        "common_lines": F.coalesce(F.array_distinct("_found.line"), F.array().cast("array<long>")),
        "kept": ~failed & ~F.coalesce("depleted", F.lit(False)),
    }).drop("_found", "depleted", "_host", *ROW_KEY)


def without_common_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Take the lines named in common_lines out of the texts; a null text stays null."""
    kept = F.filter(F.split(text_column, "\n"), lambda line: ~F.array_contains("common_lines", _line_hash(line)))
    return docs.withColumn(text_column, F.when(F.size("common_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_column))).drop("common_lines")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for each document."""
    out = apply_quality_rules(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return out.select("doc_id", *MEASURES, "base_failed", "kept")
