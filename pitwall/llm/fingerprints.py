"""Near duplicates by SimHash fingerprints, found through multi-index hashing.

A fingerprint has 64 bits, each the vote of all shingles of a text.  Where two of them
differ in at most three bits, one of their halves differs in at most one.  So each half
has a table of its own, and a fingerprint looks up the Hamming ball of radius one around
each of its halves:

1. equal fingerprints become one, however many documents have them;
2. each enters both tables, and asks both for halves that differ in one bit.  Of two such
   halves one has the bit and the other hasn't, so only the latter asks;
3. those that meet are compared in all bits, and links become connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, store
from pitwall.models.graph import connected_components

#: Bytes of a text whose words are held at a time.
TEXT_BYTES = 1 << 20
#: Fingerprints with one half in common that one task holds; more are split into parts that meet in pairs.
PART = 4096
#: Bits in which linked fingerprints may differ.  Two halves with a ball of radius one serve up to three.
MOST_BITS = 3

#: White space of ASCII becomes a space, and A to Z become small.
_FOLDED = bytes(0x20 if chr(b) in "\t\n\x0b\f\r" else ord(chr(b).lower()) for b in range(128)) + bytes(range(128, 256))


def fingerprint(text: bytes, width: int = 3, most: int = TEXT_BYTES) -> int:
    """Bits that are set in over half of the hashes of a text's shingles.

    The words of about ``most`` bytes are held at a time.
    """
    votes, n, rest, words = np.zeros(64, np.int64), 0, b"", []
    for at in range(0, len(text), most):
        piece = rest + text[at : at + most].translate(_FOLDED)
        cut = piece.rfind(b" ") + 1 if at + most < len(text) else len(piece)
        rest = piece[cut:]  # a word that may go on
        words += piece[:cut].split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
            n += len(hashes)
            words = words[len(hashes) :]
    if words and not n:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text"))
        found = np.array([fingerprint(t, width) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "print"])


def _lookups(prints: DataFrame) -> DataFrame:
    """Entries of both tables and questions to them: columns half, asks and print."""
    bits = F.array(*(F.lit(1 << i).cast("long") for i in range(32)))

    def of_table(table: int, value: Column) -> Column:
        half = value + F.lit(table << 32)
        entry = F.array(F.struct(half.alias("half"), F.lit(False).alias("asks")))
        missing = F.filter(bits, lambda bit: value.bitwiseAND(bit) == 0)
        return F.concat(entry, F.transform(missing, lambda bit: F.struct((half + bit).alias("half"), F.lit(True).alias("asks"))))

    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    at = F.explode(F.concat(of_table(0, low), of_table(1, high))).alias("at")
    return prints.select("print", at).select("at.half", "at.asks", "print")


def _dealt(lookups: DataFrame, most: int) -> DataFrame:
    """Split halves with more than ``most`` entries: each two parts meet once, and questions meet every part."""
    counted = lookups.where("not asks").groupBy("half").count()
    # Stored, so that Spark knows its size and leaves the lookups where they are.
    large = store(counted.where(F.col("count") > most).select("half", F.ceil(F.col("count") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.when(F.col("asks"), other * (parts + 1)).otherwise(F.least(other, own) * parts + F.greatest(other, own)),
    )
    return lookups.join(large, "half", "left").select("half", F.explode(meets).alias("part"), "asks", "print")


class Table:
    """Entries with one half in common, and which of them are connected."""

    def __init__(self):
        self.prints, self.root, self.size = np.zeros(8, np.uint64), np.zeros(8, np.int64), 0

    def links(self, value: np.uint64) -> np.ndarray:
        """From each connected group an entry that is near ``value``; they are one group from now on."""
        near = np.flatnonzero(np.bitwise_count(self.prints[: self.size] ^ value) <= MOST_BITS)
        roots, first = np.unique(self.root[near], return_index=True)
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]
        return self.prints[near[first]]

    def add(self, value: np.uint64) -> np.ndarray:
        if self.size == len(self.prints):
            self.prints, self.root = (np.concatenate([x, np.zeros_like(x)]) for x in (self.prints, self.root))
        found, at = self.links(value), self.size
        self.prints[at], self.root[at], self.size = value, at, at + 1
        if len(found):
            self.links(value)
        return found


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each half and part; its rows follow one another, entries first."""
    last, table = None, Table()
    for batch in batches:
        half, part, asks, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        prints, out = prints.view(np.uint64), []
        new = np.ones(len(half), bool)
        new[1:] = (half[1:] != half[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        size = np.diff([*first, len(half)])
        # Nothing meets a row that is alone, or questions without an entry.
        busy = (size > 1) & ~asks[first]
        busy[:1] = busy[-1:] = True
        for begun, n in zip(first[busy].tolist(), size[busy].tolist(), strict=True):
            if last != (half[begun], part[begun]):
                last, table = (half[begun], part[begun]), Table()
            for at in range(begun, begun + n):
                if asks[at] and not table.size:
                    break
                found = table.links(prints[at]) if asks[at] else table.add(prints[at])
                out += ((prints[at], x) for x in found)
        links = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def fingerprint_groups(
    docs: DataFrame, width: int = 5, id_column: str = "doc_id", text_column: str = "text", part: int = PART
) -> DataFrame:
    """For each row its id, fingerprint (a long) and component_id, the least id that links lead to.

    Shingles are ``width`` words, those of a shorter text all its words; A to Z count as
    small letters, and repeated shingles vote repeatedly.  Two rows link if their
    fingerprints differ in at most three bits.  Null texts and texts without words have
    fingerprint 0 and link like any other.  Rows that repeat an id each get a result of
    their own text.  A null id stays, and is a component's id only where there is no other.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    printed = store(texts.mapInArrow(partial(_fingerprints, width=width), f"id {id_type}, print long"))
    least = store(printed.groupBy("print").agg(F.min("id").alias("id")))
    met = _dealt(_lookups(least.select("print")), part).repartition("half", "part").sortWithinPartitions("half", "part", "asks", "print")
    roots = connected_components(store(met.mapInArrow(_links, "a long, b long")))
    named = least.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", F.coalesce("root", "print").alias("root"), "id")
    component = named.groupBy("root").agg(F.min("id").alias("component_id"))
    answer = named.join(component, "root").select("print", "component_id")
    return printed.join(answer, "print").select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id")


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints of three-word shingles are nearly equal."""
    found = fingerprint_groups(read(spark, folder, "documents"), width=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
