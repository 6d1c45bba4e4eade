"""Documents that share nearly all of their shingles, joined over prefix trees.

Each text is a set of shingles in one global order, rare ones first.  Two sets
that are similar enough share a shingle among their first few (the prefix), so:

1. equal sets become one node, however many documents have them;
2. nodes that share a prefix shingle meet under the least of them, their hub, if
   their sizes and the shingle's places leave room for enough others in common;
3. around each hub, bitmaps of the sets bound what two of them can share, and nodes
   without a possible partner leave before any text moves;
4. the sets that stay go into a trie.  A search walks it once for all sets with
   a common beginning, and leaves a branch when even full agreement in what
   remains can't reach the threshold, or when the sets are already connected;
5. links become connected components.

No pair is written unless it is a link, and a tree of links stands for all links
within a hub.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.key_filter import has_likely_partner
from pitwall.llm.tables import ROW_KEY, read, store, with_row_key
from pitwall.llm.word_hashes import Words, mix, row_slices, shingle_sets
from pitwall.models.graph import connected_components

#: Shingles are counted in so many bins, whatever the size of the corpus.
BINS = 1 << 16
#: Nodes with a shingle in common that are compared with one another; of more, all meet.
COMPARED = 1000
#: Sets that one trie holds; larger hubs are split into parts that meet in pairs.
TRIE_SETS = 4000


def least_overlap(size: int, other: int, percent: int) -> int:
    """Shingles that two sets of these sizes must share to reach the similarity."""
    return -(-percent * (size + other) // (100 + percent))


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """Similar sets share one of so many first shingles: the rest alone is too small."""
    return size + 1 + (-percent * size // 100)


# --- the global order -------------------------------------------------------


def _bin_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Bins that stand out from an even spread over a task's rows."""
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        for rows in row_slices(batch.column(0)):
            hashes = Words(batch.column(0)[rows], fold_case=True).windows(width)
            total += np.bincount((hashes & np.uint64(BINS - 1)).view(np.int64), minlength=BINS)
    busy = np.flatnonzero(total > 2 * total.mean() + 8)
    yield pa.RecordBatch.from_arrays([pa.array(busy), pa.array(total[busy])], names=["bin", "n"])


def frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """For each bin, the order of magnitude of its count; common shingles have high ones."""
    counted = texts.mapInArrow(partial(_bin_counts, width=width), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    levels = np.zeros(BINS, np.uint64)
    for bin_, n in counted.toPandas().itertuples(index=False):  # at most BINS rows
        levels[bin_] = min(63, int(n).bit_length())
    return levels


def _ordered_sets(texts: pa.Array, width: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and shingles, sorted by row, frequency level and hash."""
    row, hashes = shingle_sets(Words(texts, fold_case=True), width)
    token = (levels[(hashes & np.uint64(BINS - 1)).view(np.int64)] << np.uint64(58)) | (hashes >> np.uint64(6))
    order = np.lexsort((token, row))
    return row[order], token[order]


# --- nodes and hubs ---------------------------------------------------------


#: Two hashes that stand for a whole set.
SET = ["set_a", "set_b"]


def _bitmaps(row: np.ndarray, token: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each set a bit for each of its shingles, among at least twice as many and a power of two."""
    width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, 2 * size))).astype(np.int64))
    first = np.cumsum(width) - width
    bits = np.zeros(int(width.sum()), bool)
    bits[first[row] + (token & (width[row] - 1).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.append(first, len(bits)) // 8
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    """For each text: size and hash of its set, and the prefix."""
    for batch in batches:
        for rows in row_slices(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            row, token = _ordered_sets(part.column("text"), width, levels.value)
            first = np.searchsorted(row, np.arange(part.num_rows + 1))
            size = np.diff(first)
            sums = []
            for seed in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token, seed))])
                sums.append(total[first[1:]] - total[first[:-1]])
            length = np.where(size > 0, prefix_length(size, percent), 0)
            place = np.arange(len(token)) - first[row]
            prefix = token[place < length[row]]
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", *ROW_KEY)), pa.array(size), _bitmaps(row, token, size), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix.view(np.int64)))],
                names=["id", *ROW_KEY, "size", "bits", *SET, "prefix"],
            )


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of a prefix; ``at`` is its place and the set's size."""
    for batch in batches:
        node, size = (batch.column(c).to_numpy() for c in ("node", "size"))
        prefix = batch.column("prefix")
        length = prefix.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(node)), length)
        place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        yield pa.RecordBatch.from_arrays([prefix.flatten(), pa.array(node[row]), pa.array(size[row] << 32 | place)], names=["key", "node", "at"])


def _can_link(place: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which nodes have another for which the shingle can be the first of enough in common."""
    rest = size - place
    need = -(-percent * (size[:, None] + size) // (100 + percent))
    fit = np.minimum(rest[:, None], rest) >= need
    np.fill_diagonal(fit, False)
    return fit.any(axis=1)


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Nodes with the hubs under which they can meet a similar one; rows of one key follow one another."""
    held = np.zeros((4, 0), np.int64)  # the last key's rows so far
    crowd = None  # a key with too many nodes to compare, and its hub

    def close(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The memberships of whole keys."""
        first = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1))
        count = np.diff([*first, rows.shape[1]])
        nodes, hubs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        twos = first[count == 2]  # most are pairs
        rest = [rows[3][twos + i] - rows[2][twos + i] for i in (0, 1)]
        fit = np.minimum(*rest) >= -(-percent * (rows[3][twos] + rows[3][twos + 1]) // (100 + percent))
        for i in (0, 1):
            nodes.append(rows[1][twos[fit] + i])
            hubs.append(rows[1][twos[fit]])
        for at, n in zip(first[count > 2].tolist(), count[count > 2].tolist(), strict=True):
            own = rows[1][at : at + n]
            if n <= COMPARED:
                own = own[_can_link(rows[2][at : at + n], rows[3][at : at + n], percent)]
            nodes.append(own)
            hubs.append(np.repeat(own[:1], len(own)))
        return np.concatenate(nodes), np.concatenate(hubs)

    def batch_of(nodes: np.ndarray, hubs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(hubs)], names=["node", "hub"])

    for batch in batches:
        key, node, at = (batch.column(c).to_numpy() for c in ("key", "node", "at"))
        rows = np.stack([key, node, at & 0xFFFFFFFF, at >> 32])
        if crowd is not None:
            more = int(np.searchsorted(rows[0] != crowd[0], True))
            yield batch_of(rows[1][:more], np.full(more, crowd[1]))
            rows = rows[:, more:]
            if not rows.shape[1]:
                continue
            crowd = None
        rows = np.concatenate([held, rows], axis=1)
        if not rows.shape[1]:
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        held = rows[:, last:]
        yield batch_of(*close(rows[:, :last]))
        if held.shape[1] > COMPARED:
            crowd = (held[0][0], held[1][0])
            yield batch_of(held[1], np.full(held.shape[1], crowd[1]))
            held = held[:, :0]
    yield batch_of(*close(held))


def _hubs(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes with the hubs under which they can meet a similar one."""
    rows = nodes.select("node", "size", "prefix").mapInArrow(_prefix_rows, "key long, node long, at long")
    dealt = rows.repartition("key").sortWithinPartitions("key", "node")
    return dealt.mapInArrow(partial(_meet, percent=percent), "node long, hub long").distinct()


def _dealt(members: DataFrame, most: int) -> DataFrame:
    """Split hubs with more than ``most`` nodes so that each two parts meet once."""
    members = store(members)
    large = members.groupBy("hub").count().where(F.col("count") > most).select(
        "hub", F.ceil(2 * F.col("count") / most).cast("int").alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    meets = F.when(parts == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(other, own) * parts + F.greatest(other, own))
    )
    return members.join(large, "hub", "left").select("node", "hub", F.explode(meets).alias("part"))


def with_possible_partner(size: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another of the group.

    A bit that one bitmap has and the other hasn't is a shingle that isn't shared.
    """
    kept = np.zeros(len(size), bool)
    width = np.array([len(b) for b in bitmaps])
    for own in np.unique(width).tolist():
        rows = np.flatnonzero((width == own) | (width == 2 * own))  # similar sets differ in width by one step at most
        bits = np.zeros((len(rows), own // 8), np.uint64)
        for i, r in enumerate(rows.tolist()):
            for half in np.frombuffer(bitmaps[r], np.uint64).reshape(-1, own // 8):
                bits[i] |= half
        wider = rows[width[rows] != own]
        for i in np.flatnonzero(width[rows] == own).tolist():
            if kept[rows[i]] and kept[wider].all():  # others of its width look for partners themselves
                continue
            shared = np.minimum(
                size[rows[i]] - np.bitwise_count(bits[i] & ~bits).sum(axis=1, dtype=np.int64),
                size[rows] - np.bitwise_count(bits & ~bits[i]).sum(axis=1, dtype=np.int64),
            )
            fit = shared >= -(-percent * (size[rows[i]] + size[rows]) // (100 + percent))
            fit[i] = False
            if fit.any():
                kept[rows[fit]] = kept[rows[i]] = True
    return kept


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Memberships of nodes that may have a link around their hub; the rows of a hub's part follow one another."""
    at, nodes, sizes, bitmaps = None, [], [], []

    def close() -> pa.RecordBatch:
        kept = np.array(nodes, np.int64)[with_possible_partner(np.array(sizes, np.int64), bitmaps, percent)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(kept), at[0] if at else 0)), pa.array(np.full(len(kept), at[1] if at else 0, np.int32)), pa.array(kept)],
            names=["hub", "part", "node"],
        )

    for batch in batches:
        for hub, part, node, size, bits in zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "node", "size", "bits")), strict=True):
            if at != (hub, part):
                if nodes:
                    yield close()
                at, nodes, sizes, bitmaps = (hub, part), [], [], []
            nodes.append(node)
            sizes.append(size)
            bitmaps.append(bits)
    yield close()


# --- tries ------------------------------------------------------------------


class Branch:
    """A run of tokens that all sets below it share, and what follows."""

    __slots__ = ("tokens", "below", "sets", "low", "high", "one", "prefix")

    def __init__(self, tokens: np.ndarray, size: int, one: int | None = None):
        self.tokens, self.below, self.sets = tokens, {}, []
        self.low = self.high = size
        self.one = one  # any set below, if all of them are connected
        self.prefix: list[int] = []  # of a first branch: how all sets below begin


class Trie:
    """Ordered sets by common beginnings, with the sizes that occur below each branch."""

    def __init__(self, percent: int, connected: Callable[[int, int], bool]):
        self.percent, self.connected = percent, connected
        self.top = Branch(np.zeros(0, np.uint64), 0)

    def add(self, name: int, tokens: np.ndarray) -> None:
        """Add a set, once it is connected with those that it links to."""
        self._insert(name, tokens)
        first = self.top.below[int(tokens[0])]
        length = int(prefix_length(first.high, self.percent))
        first.prefix = first.tokens[:length].tolist()

    def _insert(self, name: int, tokens: np.ndarray) -> None:
        at, depth, size = self.top, 0, len(tokens)
        while depth < size:
            branch = at.below.get(int(tokens[depth]))
            if branch is None:
                branch = at.below[int(tokens[depth])] = Branch(tokens[depth:], size, name)
                branch.sets.append(name)
                return
            common = min(len(branch.tokens), size - depth)
            other = np.flatnonzero(branch.tokens[:common] != tokens[depth : depth + common])
            common = int(other[0]) if len(other) else common
            if common < len(branch.tokens):  # part the branch where the two sets part
                upper = Branch(branch.tokens[:common], size, branch.one)
                upper.low, upper.high = branch.low, branch.high
                branch.tokens = branch.tokens[common:]
                upper.below[int(branch.tokens[0])] = branch
                at.below[int(tokens[depth])] = branch = upper
            branch.low, branch.high = min(branch.low, size), max(branch.high, size)
            if branch.one is not None and not self.connected(branch.one, name):
                branch.one = None
            at, depth = branch, depth + common
        at.sets.append(name)

    def _need(self, size: int, branch: Branch) -> int:
        return least_overlap(size, max(branch.low, -(-self.percent * size // 100)), self.percent)

    def similar(self, name: int, tokens: np.ndarray) -> Iterator[int]:
        """Sets that are similar enough to ``tokens``; those connected with ``name`` are passed over."""
        size, own, first = len(tokens), set(tokens.tolist()), []
        for branch in self.top.below.values():
            common, length = len(own.intersection(branch.prefix)), len(branch.prefix)
            if common + branch.high - length >= self._need(size, branch):
                first.append((common / length, len(first), branch))
        # The likeliest come last and are taken first: after one link, all connected branches are passed over.
        stack = [(branch, 0, 0) for _, _, branch in sorted(first)]
        while stack:
            branch, depth, shared = stack.pop()
            if branch.one is not None and self.connected(branch.one, name):
                continue
            need = self._need(size, branch)
            if min(size, branch.high) < need:
                continue
            place = np.searchsorted(tokens, branch.tokens)
            shared += int(np.count_nonzero(tokens[np.minimum(place, size - 1)] == branch.tokens))
            depth += len(branch.tokens)
            passed = int(np.searchsorted(tokens, branch.tokens[-1], side="right"))
            for other in branch.sets:  # their size is the depth
                if shared >= least_overlap(size, depth, self.percent) and not self.connected(other, name):
                    yield other
            if shared + min(size - passed, branch.high - depth) >= need:
                stack.extend((below, depth, shared) for below in branch.below.values())


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set that links lead to."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    trie = Trie(percent, lambda a, b: find(a) == find(b))
    for name, tokens in enumerate(sets):
        for other in trie.similar(name, tokens):
            a, b = find(name), find(other)
            root[max(a, b)] = min(a, b)
        trie.add(name, tokens)
    return [find(x) for x in range(len(sets))]


def _links(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    """Links within each hub; its rows follow one another."""
    at, nodes, sets = None, [], []

    def close() -> pa.RecordBatch:
        roots = linked_sets(sets, percent) if len(sets) > 1 else []
        linked = [(nodes[i], nodes[r]) for i, r in enumerate(roots) if i != r]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for rows in row_slices(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            row, token = _ordered_sets(part.column("text"), width, levels.value)
            first = np.searchsorted(row, np.arange(part.num_rows + 1))
            for i, (hub, piece, node) in enumerate(zip(*(part.column(c).to_pylist() for c in ("hub", "part", "node")), strict=True)):
                if at != (hub, piece):
                    if len(sets) > 1:
                        yield close()
                    at, nodes, sets = (hub, piece), [], []
                nodes.append(node)
                sets.append(token[first[i] : first[i + 1]].copy())
    yield close()


# --- the operator -----------------------------------------------------------


def _grouped(docs: DataFrame, width: int, percent: int, trie_sets: int) -> DataFrame:
    """Row keys, id and n_shingles of documents, with their component's root and least id; null without shingles."""
    keyed = with_row_key(docs, "id", "text")
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(keyed.select("text"), width))
    id_type = keyed.schema["id"].dataType.simpleString()
    described = store(keyed.mapInArrow(
        partial(_describe, width=width, percent=percent, levels=levels),
        f"id {id_type}, _key_a long, _key_b int, size long, bits binary, set_a long, set_b long, prefix array<long>",
    ).withColumn("node", F.monotonically_increasing_id()))
    with_words = described.where("size > 0")
    # Of rows with one set the first stands for all.
    first = F.row_number().over(Window.partitionBy(*SET).orderBy("node"))
    met = _dealt(_hubs(with_words.drop("bits").withColumn("copy", first).where("copy = 1"), percent), trie_sets)
    met = met.join(described.select("node", "size", "bits"), "node").repartition("hub", "part").sortWithinPartitions("hub", "part")
    members = store(met.mapInArrow(partial(_possible, percent=percent), "hub long, part int, node long"))
    asked = members.join(described.select("node", *ROW_KEY), "node")
    texts = keyed.select(*ROW_KEY, "text").where(has_likely_partner(asked, ROW_KEY)).dropDuplicates(ROW_KEY)
    met = asked.join(texts, ROW_KEY).select("hub", "part", "node", "text")
    links = met.repartition("hub", "part").sortWithinPartitions("hub", "part", "node").mapInArrow(
        partial(_links, width=width, percent=percent, levels=levels), "a long, b long"
    )
    roots = connected_components(store(links))
    sets = with_words.groupBy(*SET).agg(F.min("node").alias("node"), F.min("id").alias("id"))
    named = store(sets.join(roots, "node", "left").select(*SET, F.coalesce("root", "node").alias("root"), "id"))
    component = named.groupBy("root").agg(F.min("id").alias("component_id"))
    answer = named.join(component, "root").select(*SET, "root", "component_id")
    return described.join(answer, SET, "left").select(*ROW_KEY, "id", F.col("size").alias("n_shingles"), "root", "component_id")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
    trie_sets: int = TRIE_SETS,
) -> DataFrame:
    """For each row its id, n_shingles and component_id, the least id that links lead to.

    Words are compared without regard to the case of A to Z.  Two texts link if
    their sets of ``width``-word shingles have at least ``percent`` hundredths of
    their union in common; a text with fewer words has its whole sequence as one
    shingle.  Empty and null texts have no shingles and link with nothing, so each
    is its own component.  Rows that repeat an id each get a result of their own
    text.  A null id stays null where no other id is in the component.
    """
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return _grouped(given, width, percent, trie_sets).select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))


def without_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", trie_sets: int = TRIE_SETS
) -> DataFrame:
    """The documents with one row left of each group of near duplicates: that of the least id, null last.

    Groups are those of :func:`near_duplicate_groups`.  Exactly one row stays of each,
    also where ids are null or repeat, and whole rows too.  Texts without words aren't
    duplicates of each other, so all of them stay.  Other columns stay as they are, but for
    those named like ``ROW_KEY``, which go.
    """
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    grouped = store(_grouped(given, width, percent, trie_sets).where("n_shingles > 0").select("root", *ROW_KEY, "id"))
    order = F.struct(F.col("id").isNull(), "id", *ROW_KEY)
    first = grouped.groupBy("root").agg(F.min(order).alias("first"))
    keys = grouped.groupBy("root", *ROW_KEY, "id").agg(F.count(F.lit(1)).alias("rows")).join(first, "root")
    keys = store(keys.select(*ROW_KEY, "rows", (F.col("first") == order).alias("stays")).where("rows > 1 or not stays"))
    keyed = with_row_key(docs.drop(*ROW_KEY), id_column, text_column)
    met = has_likely_partner(keys, ROW_KEY)
    rest = keyed.where(met).join(keys, ROW_KEY, "left")
    once = rest.where("stays").drop("rows", "stays").dropDuplicates(ROW_KEY)
    others = rest.where("stays is null").drop("rows", "stays")
    return keyed.where(~met).unionByName(others).unionByName(once).drop(*ROW_KEY)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 in 100 of their four-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"), width=4, percent=85)
