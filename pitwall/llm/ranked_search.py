"""Ranking all documents for many search items at once.

Items of one kind share many terms, so their scores have partial sums in common.
``SharedSums`` finds pairs of terms that several items hold, gives each pair a node,
and goes on with pairs of nodes, until no two items have anything left in common.  An
item is then the sum of a few nodes.  For a block of documents every node is added up
once, whatever the number of items above it.

Documents are never shuffled.  Each task adds up its own documents, and only the best
of every item leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.tables import read

#: Bytes of terms: ASCII letters and digits, A to Z made small, and all that is not ASCII.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(128)) + bytes(range(128, 256))
#: Bytes of a text whose terms are held at a time.
TEXT_BYTES = 1 << 22
#: Sums held at a time, over a block of documents.
CELLS = 2_000_000
#: Items that one pass over the documents ranks.
ITEMS_PER_PASS = 1000
#: Groups of tasks whose best are ranked before all meet.
SLICES = 32


def terms(text: bytes, most: int = TEXT_BYTES) -> Iterator[list[bytes]]:
    """The terms of a text in order, those of about ``most`` bytes at a time."""
    rest = b""
    for at in range(0, len(text), most):
        piece = rest + text[at : at + most].translate(_FOLDED)
        cut = piece.rfind(b" ") + 1 if at + most < len(text) else len(piece)
        rest = piece[cut:]  # a term that may go on
        yield piece[:cut].split()


class SharedSums:
    """The terms of each item, added up over shared nodes.

    ``vocabulary`` numbers the terms.  ``rounds`` holds for each round the left and
    right parts of its nodes, which are numbered on from the terms.  ``items`` holds
    the parts that are left of each item, repeated terms repeatedly.
    """

    def __init__(self, items: list[list[bytes]]):
        common = Counter(t for item in items for t in set(item))
        self.vocabulary = {t: i for i, t in enumerate(sorted(common, key=lambda t: (-common[t], t)))}
        self.items = [sorted(self.vocabulary[t] for t in item) for item in items]
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(self.vocabulary)
        while nodes := self._pair_up():
            self.rounds.append(tuple(np.array(x) for x in zip(*nodes, strict=True)))

    def _pair_up(self) -> dict[tuple[int, int], int]:
        """Replace neighbours that several items hold with nodes."""
        holders = Counter(pair for item in self.items for pair in set(pairwise(item)))
        nodes: dict[tuple[int, int], int] = {}
        for number, item in enumerate(self.items):
            out, at = [], 0
            while at < len(item):
                pair, following = tuple(item[at : at + 2]), tuple(item[at + 1 : at + 3])
                if holders[pair] > 1 and holders[pair] >= holders[following]:
                    out.append(nodes.setdefault(pair, self.size + len(nodes)))
                    at += 2
                else:
                    out.append(item[at])
                    at += 1
            self.items[number] = out
        self.size += len(nodes)
        return nodes

    def add_up(self, sums: np.ndarray) -> np.ndarray:
        """Sums of all items that have terms; ``sums`` has a row for each term and node."""
        node = len(self.vocabulary)
        for left, right in self.rounds:
            np.add(sums[left], sums[right], out=sums[node : node + len(left)])
            node += len(left)
        held = [item for item in self.items if item]
        first = np.cumsum([0, *map(len, held)])[:-1]
        return np.add.reduceat(sums[np.concatenate(held)], first, axis=0)


def _occurrences(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of the texts, then row, term and count for each term of the vocabulary in a row."""
    length, pairs, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, text in enumerate(texts):
        found = []
        for words in terms(text.as_buffer().to_pybytes() if text.is_valid else b""):
            length[row] += len(words)
            number = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            found.append(number[number >= 0])
        if found:
            term, count = np.unique(np.concatenate(found), return_counts=True)
            pairs.append(row * len(vocabulary) + term)
            counts.append(count)
    row, term = np.divmod(np.concatenate(pairs), max(1, len(vocabulary)))
    return length, row, term, np.concatenate(counts)


def _count(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Documents of each term; after the last term, documents with terms and all their terms."""
    n = len(vocabulary.value)
    total = np.zeros(n + 2, np.int64)
    for batch in batches:
        length, _, term, _ = _occurrences(batch.column(0), vocabulary.value)
        total[:n] += np.bincount(term, minlength=n)
        total[n:] += np.count_nonzero(length), length.sum()
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], search, top: int) -> Iterator[pa.RecordBatch]:
    sums, weight, documents, all_terms = search.value
    names = np.array([i for i, item in enumerate(sums.items) if item])
    least = np.ones(len(names), np.int64)  # what a document needs to be among the best of this task
    rows = max(1, CELLS // (sums.size + sum(map(len, sums.items))))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            part = part.take(pc.sort_indices(part.column("id")))  # then equal scores stay in the order of ids
            length, row, term, count = _occurrences(part.column("text"), sums.vocabulary)
            norm = 100 - 25 + 25 * length * documents // max(1, all_terms)
            scores = np.zeros((sums.size, part.num_rows), np.int64)
            scores[term, row] = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[row]))
            scores = sums.add_up(scores)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            score = np.take_along_axis(scores, order, 1)
            item, place = np.nonzero(score >= least[:, None])
            if score.shape[1] == top:
                least = np.maximum(least, score[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[item]), part.column("id").take(pa.array(order[item, place])), pa.array(score[item, place])],
                names=["item", "id", "score"],
            )


def _ranked(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents for each item: item id, rank from 1, document id and score.

    A term counts more the fewer documents hold it, and less in long documents; an
    item's repeated terms count repeatedly.  Only scores above 0 are returned, and equal
    ones are ranked by id, null last.  Null or empty items find nothing, and so do terms
    that no document has.  Items that are equal in id and text count once; of items that
    share an id, each has its own ranks.  Documents that repeat an id are ranked one by
    one.  Items are taken to the driver and broadcast ``ITEMS_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    rows = asked.toLocalIterator()
    id_type, found = texts.schema["id"].dataType.simpleString(), []
    while some := list(islice(rows, ITEMS_PER_PASS)):
        sums = SharedSums([[t for piece in terms((r["text"] or "").encode()) for t in piece] for r in some])
        if not sums.size:
            continue
        vocabulary = spark.sparkContext.broadcast(sums.vocabulary)
        counted = texts.select("text").mapInArrow(partial(_count, vocabulary=vocabulary), "term long, n long")
        n = Counter(dict(counted.groupBy("term").agg(F.sum("n")).collect()))  # a row for each term of these items
        documents, all_terms = n[len(sums.vocabulary)], n[len(sums.vocabulary) + 1]
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n[t] + 1))) for t in range(len(sums.vocabulary))]
        search = spark.sparkContext.broadcast((sums, np.array(weight), documents, all_terms))
        best = texts.mapInArrow(partial(_best, search=search, top=top), f"item long, id {id_type}, score long")
        best = _ranked(best.withColumn("slice", F.pmod(F.spark_partition_id(), F.lit(SLICES))), top, "item", "slice")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(some)], f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found.append(_ranked(best, top, "item").join(F.broadcast(names), "item"))
    out = found[0] if found else spark.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, id {id_type}, score long")
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("item_id").alias(item_id_column), "rank", F.col("id").alias(id_column), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
