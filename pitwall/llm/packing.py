"""Packing tokenised documents into sequences of one length.

Documents are put end to end and cut every so many tokens, so that only the last
sequence has padding.  Where a document begins follows from prefix sums in two
passes: over the documents within each partition, then over the totals of the
partitions.  Cutting needs no shuffle; a document that lies across a boundary
becomes several pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from pitwall.llm.tables import read, store

#: Words whose tokens a Python worker remembers, at about 200 bytes each, also after the job.
REMEMBERED_WORDS = 1_200_000


class Encoder:
    """Token ids of texts as bytes, 2 or 4 per id."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in encoded]

    def encode_words(self, text: bytes, remembered: int = REMEMBERED_WORDS) -> bytes:
        """For tokenizers that never join tokens over white space: each word is encoded once."""
        words = text.split()
        tokens = list(map(self.words.get, words))
        if None in tokens:
            if len(self.words) > remembered:
                self.words.clear()
            new = [w for w in set(words) if w not in self.words]
            self.words.update(zip(new, self.encode([w.decode() for w in new]), strict=True))
            tokens = map(self.words.__getitem__, words)
        return b"".join(tokens)


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """One encoder for all tasks of a Python worker, which keeps to the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(model)


def _tokens(batches: Iterator[pa.RecordBatch], model, end_id: int, word_by_word: bool, remembered: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(model.value)
    end = np.array([end_id], encode.kind).tobytes()
    first, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            if word_by_word:
                raw = (x.as_buffer() for x in rows.column("text"))
                tokens = [(encode.encode_words(b.to_pybytes(), remembered) if b is not None else b"") + end for b in raw]
            else:
                tokens = [t + end for t in encode.encode([x or "" for x in rows.column("text").to_pylist()])]
            counts = np.array([len(t) // encode.kind.itemsize for t in tokens], np.int64)
            starts = first + np.cumsum(counts) - counts
            first += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(starts), pa.array(counts), pa.array(tokens, pa.binary())],
                names=["id", "part", "first", "n", "tokens"],
            )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, start, size, at, ids = [], [], [], [], []
        columns = (batch.column(c).to_numpy() for c in ("first", "n"))
        for r, (first, n, tokens) in enumerate(zip(*columns, batch.column("tokens"), strict=True)):
            data = np.frombuffer(tokens.as_buffer(), "<u2" if len(tokens.as_buffer()) == 2 * n else "<u4").astype("<u4")
            begun = 0
            while begun < n:
                piece = min(n - begun, length - (first + begun) % length)
                row.append(r)
                start.append(begun)
                size.append(piece)
                at.append(first + begun)
                ids.append(data[begun : begun + piece].tobytes())
                begun += piece
        row, at = pa.array(row, pa.int64()), np.array(at, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(row), pa.array(start, pa.int64()), pa.array(size, pa.int64()), batch.column("n").take(row),
             pa.array(at // length), pa.array(at % length), pa.array(ids, pa.binary())],
            names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, word_by_word: bool = False,
    id_column: str = "doc_id", text_column: str = "text", remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Pieces of documents with their places in sequences of ``length`` tokens.

    A document is its text's tokens and ``end_id``; a null or empty text is ``end_id``
    alone.  Returns for each piece: id, start (the document's tokens before it),
    length, doc_tokens, sequence_id, offset (within the sequence), and ids (unsigned
    32-bit, little-endian).  Offsets have no gaps; the last sequence may be short.
    ``word_by_word`` is faster and right for tokenizers that drop white space; it
    remembers the tokens of up to ``remembered_words`` words for each worker.  Null
    and repeated ids are kept: each row is a document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = store(texts.mapInArrow(
        partial(_tokens, model=model, end_id=end_id, word_by_word=word_by_word, remembered=remembered_words),
        f"id {id_type}, part int, first long, n long, tokens binary",
    ))
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))  # a row for each task
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = encoded.join(F.broadcast(before), "part").select("id", (F.col("before") + F.col("first")).alias("first"), "n", "tokens")
    out = placed.mapInArrow(
        partial(_cut, length=length),
        f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
    return out.withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_sequences(read(spark, folder, "documents"), tokenizer, end_id=1, word_by_word=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
