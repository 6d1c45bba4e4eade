"""Hard negatives for contrastive training, found by branch and bound over dimensions.

An anchor's positives are its best rows of the same label.  Its hard negatives are rows
of other labels that score a little lower than a positive: within a window of scores.

Rows lie in blocks, with a column for each dimension.  A search reads the columns in
which its anchor is largest first.  After every few, the least and greatest values of
the columns that remain bound the score of each row.  Rows that can't be in a window any
more, or not among its best, leave the candidates, and only the others are read on.

Each block meets all anchors, which stream past it, so a task holds one block whatever
the number of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.tables import read, store

#: Most rows of a block.
BLOCK_ROWS = 1 << 15
#: Columns that are read between two looks at the bounds.
STEP = 8
#: Squared length of a vector up to which all inner products are exact in doubles.
EXACT = 2.0**51


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows that take part: columns asks, row (a number), id, label (a hash) and vector (whole numbers)."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.lit(scale) * x.cast("double"), F.lit(2.0)))
    whole = F.transform("vector", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("int"))
    # A null component makes the sum null, and NaN is above all numbers.
    fit = rows.where(F.col("label").isNotNull() & (square < EXACT))
    return fit.select("asks", F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("label").alias("label"), whole.alias("vector"))


class Block:
    """Rows with vectors of one length, sorted by label and id."""

    def __init__(self, rows: pa.Table):
        by_id = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("row", "ascending")]))
        order = np.argsort(by_id.column("label").to_numpy(), kind="stable")
        rows = by_id.take(pa.array(order))
        self.ids, self.place = rows.column("id").combine_chunks(), order
        self.label, self.row = (rows.column(c).to_numpy() for c in ("label", "row"))
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy()
        self.columns = np.ascontiguousarray(vectors.reshape(len(order), -1).T, dtype=np.float64)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def candidates(self, label: int, row: int, same: bool) -> np.ndarray:
        """Other rows of the same label, or rows of other labels."""
        begin, end = np.searchsorted(self.label, label, "left"), np.searchsorted(self.label, label, "right")
        if same:
            return begin + np.flatnonzero(self.row[begin:end] != row)
        return np.concatenate([np.arange(begin), np.arange(end, len(self.label))])

    def search(self, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the rows of ``alive`` with its ``top`` best, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        score = np.zeros(len(alive))
        for at in range(0, len(order), STEP):
            used = order[at : at + STEP]
            if 2 * len(alive) > len(self.row):
                score += (anchor[used] @ self.columns[used])[alive]
            else:
                score += anchor[used] @ self.columns[used[:, None], alive]
            least, most = score + rest[0, at + len(used)], score + rest[1, at + len(used)]
            keep = np.zeros(len(alive), bool)
            for low, high in windows:
                surely = least[(least >= low) & (most <= high)]
                need = np.partition(surely, -top)[-top] if len(surely) >= top else low
                keep |= (most >= need) & (least <= high)
            alive, score = alive[keep], score[keep]
            if not len(alive):
                break
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            best = inside[np.lexsort((self.place[alive[inside]], -score[inside]))[:top]]
            yield alive[best], score[best].astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], same: bool, top: int) -> Iterator[pa.RecordBatch]:
    """Rows of a block come first, then the anchors."""
    at, rows, blocks = None, [], {}
    for batch in batches:
        number, asks = batch.column("block").to_numpy(), batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
        for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(number)], strict=True):
            part = batch.slice(begin, end - begin)
            if begin == end:
                continue
            if at != number[begin]:
                at, rows, blocks = number[begin], [], {}
            if not asks[begin]:
                rows.append(part.select(["row", "id", "label", "vector"]))
                continue
            if rows:
                held, rows = pa.Table.from_batches(rows), []
                length = pc.list_value_length(held.column("vector"))
                blocks = {n: Block(held.filter(pc.equal(length, n))) for n in pc.unique(length).to_pylist()}
            yield _answers(part, blocks, same, top)


def _answers(anchors: pa.RecordBatch, blocks: dict[int, Block], same: bool, top: int) -> pa.RecordBatch:
    windows, vectors = anchors.column("windows"), anchors.column("vector")
    every = windows.flatten()
    low, high = (every.field(c).to_numpy() for c in ("low", "high"))
    first = np.cumsum([0, *pc.list_value_length(windows).to_pylist()])
    who, about, score, ids, row = [], [], [], [anchors.column("id").slice(0, 0)], []
    for i, (own, label) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("row", "label")), strict=True)):
        anchor = vectors[i].values.to_numpy().astype(np.float64)
        if (block := blocks.get(len(anchor))) is None:
            continue
        span = range(first[i], first[i + 1])
        for w, (found, scores) in zip(span, block.search(anchor, block.candidates(label, own, same), [(low[w], high[w]) for w in span], top), strict=True):
            who += [i] * len(found)
            about += [w] * len(found)
            score.append(scores)
            row.append(block.row[found])
            ids.append(block.ids.take(pa.array(found)))
    who = pa.array(who, pa.int64())
    return pa.RecordBatch.from_arrays(
        [anchors.column("row").take(who), anchors.column("id").take(who), every.take(pa.array(about, pa.int64())),
         pa.array(np.concatenate([np.zeros(0, np.int64), *row])), pa.concat_arrays(ids), pa.array(np.concatenate([np.zeros(0, np.int64), *score]))],
        names=["anchor", "anchor_id", "window", "row", "id", "score"],
    )


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, top: int) -> DataFrame:
    """For each window of each anchor its best rows, ranked."""
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = rows.withColumns({"block": block, "windows": F.lit(None).cast(anchors.schema["windows"].dataType)}).unionByName(
        anchors.withColumn("block", every)
    )
    kinds = {f.name: f.dataType.simpleString() for f in anchors.schema}
    window = kinds["windows"].removeprefix("array<").removesuffix(">")
    found = met.repartitionById(blocks, "block").sortWithinPartitions("block", F.col("windows").isNotNull()).mapInArrow(
        partial(_search, same=same, top=top),
        f"anchor long, anchor_id {kinds['id']}, window {window}, row long, id {kinds['id']}, score long",
    )
    order = Window.partitionBy("anchor", "window.row").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and positive the best negatives whose score is in ``percent`` of the positive's.

    ``anchors`` is a condition on the rows.  Components are multiplied by ``scale`` and
    rounded down, and a score is the inner product of two rows.  Equal scores are ranked
    by id, null last.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null label or vector, or with a component that is null or not finite, take
    no part, nor do vectors whose scaled length reaches about 47 million, as their scores
    aren't exact.  Vectors only meet those of the same length.  Rows that repeat an id count
    one by one, and each is another row for the others.  An anchor without positives, and a
    positive with a score below 0, have no negatives.
    """
    given = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"), anchors.alias("asks"))
    held = store(whole_vectors(given, scale))
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-held.count() // BLOCK_ROWS))
    every, asking = held.drop("asks"), held.where("asks").drop("asks")

    def window(row: Column, id_: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(row.alias("row"), id_.alias("id"), score.alias("score"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    widest = window(F.col("row"), F.col("id"), F.lit(0).cast("long"), F.lit(-int(EXACT) * 2), F.lit(int(EXACT) * 2))
    near = _best(every, asking.withColumn("windows", F.array(widest)), blocks, same=True, top=positives)
    score, (least, most) = F.col("score"), percent
    below = window(F.col("row"), F.col("id"), score, F.expr(f"({least} * score + 99) div 100"), F.expr(f"({most} * score) div 100"))
    windows = near.where(score >= 0).groupBy(F.col("anchor").alias("row")).agg(F.collect_list(below).alias("windows"))
    found = _best(every, store(asking.join(windows, "row")), blocks, same=False, top=negatives)
    return found.select(
        "anchor_id", F.col("window.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("window.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; labels of every seventh are moved on by one."""
    rows = read(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
