"""Telling the language of texts by the nearest of several centroids per language.

A text is a vector of its byte pairs and triples, weighted by TF-IDF and normalised.
Labelled texts of one language are clustered, since news, code comments and poems look
different, and each cluster's mean is a centroid.  A text gets the language of the
centroid with the largest cosine; one that is further off than the cluster's own
members is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import read, store
from pitwall.llm.word_hashes import row_slices

#: Pairs and triples of bytes are counted in so many bins.
BINS = 1 << 13
#: Different labelled texts of each language that are clustered, on average.
SAMPLE = 1500

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[: ord("A")] = 32  # digits, marks and controls part words
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(ord("Z") + 1, ord("a")), *range(ord("z") + 1, 128)]] = 32


def gram_counts(texts: pa.Array) -> np.ndarray:
    """A row of BINS counts for each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    total = np.zeros((len(texts), BINS), np.float32)
    raw = texts.buffers()[2]
    if raw is None:
        return total
    data = np.frombuffer(raw, np.uint8)
    for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(low, high, 1 << 20):  # long texts in blocks, which overlap by two bytes
            code = _FOLD[data[at : min(at + (1 << 20) + 2, high)]]
            pairs = code[:-1] << np.uint32(8) | code[1:]
            triples = pairs[:-1] << np.uint32(8) | code[2:]
            for grams in (pairs[: 1 << 20], triples | np.uint32(1 << 24)):
                total[row] += np.bincount((grams * np.uint32(2654435769)) >> np.uint32(32 - 13), minlength=BINS)
    return total


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(gram_counts(texts)) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.maximum(length, 1e-9)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(BINS, np.int64), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            total += (gram_counts(batch.column("text").slice(at, 256)) > 0).sum(axis=0)
        n += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BINS)), pa.array(np.append(n, total))], names=["bin", "n"])


def _cluster(group: pd.DataFrame, idf: np.ndarray, clusters: int) -> pd.DataFrame:
    """Spherical k-means from far-apart starts; reach is the cosine that nearly all members have.

    Each member is compared with the mean of the others, as a new text would be: it is no
    part of the mean itself.  A cluster of one text takes the least reach of the language's
    others; a language with no other rejects nothing.
    """
    points = np.concatenate([vectors(pa.array(group["text"][at : at + 256], pa.string()), idf) for at in range(0, len(group), 256)])
    centres = [points.mean(axis=0)]
    while len(centres) < min(clusters, len(points)):
        centres.append(points[np.argmin((points @ np.stack(centres).T).max(axis=1))])
    centres = np.stack(centres)
    for _ in range(12):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        near = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    near = (points @ centres.T).argmax(axis=1)
    used = [k for k in range(len(centres)) if (near == k).any()]
    reach = {}
    for k in used:
        if (near == k).sum() < 2:
            continue
        total = points[near == k].sum(axis=0, dtype=np.float64)
        shared = points[near == k] @ total
        others = np.sqrt(np.maximum(total @ total - 2 * shared + 1, 0))  # length of the others' sum
        reach[k] = float(np.quantile((shared - 1) / np.maximum(others, 1e-3), 0.01))
    least = min(reach.values(), default=0.0)
    return pd.DataFrame({"lang": group["lang"].iloc[0], "reach": [reach.get(k, least) for k in used], "centre": [centres[k].astype(np.float32) for k in used]})


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, clusters: int = 4) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """IDF weights, and the language, reach and centre of each centroid.

    ``labelled`` has lang and text.  The weights count all labelled texts.  Centroids are
    learned from about ``sample`` different texts of each language, whole, chosen by their
    hash, so copies don't add to what one task clusters.  Texts without letters or label
    are not used.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = usable.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").count()
    shares = texts.select("lang", (sample / F.col("count")).alias("share"))  # a row for each language
    draw = (F.shiftrightunsigned(F.xxhash64("text"), 11)) / F.lit(float(1 << 53))
    drawn = usable.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    chosen = store(drawn.select("lang", "text").distinct())
    counts = usable.select("text").mapInArrow(_frequencies, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.set_index("bin")["n"].reindex(range(-1, BINS), fill_value=0).to_numpy()
    idf = (np.log((1 + counts[0]) / (1 + counts[1:])) + 1).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        return _cluster(group, idf, clusters)

    found = chosen.groupBy("lang").applyInPandas(cluster, "lang string, reach double, centre array<float>")
    rows = sorted(found.collect(), key=lambda r: (r["lang"], r["centre"]))  # ``clusters`` rows for each language
    centres = np.array([r["centre"] for r in rows], np.float32).reshape(-1, BINS)
    return idf, [r["lang"] for r in rows], np.array([r["reach"] for r in rows]), centres


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    idf, names, reach, centres = model.value
    for batch in batches:
        for rows in row_slices(batch.column("text")):
            for at in range(rows.start, rows.stop, 256):
                part = batch.slice(at, min(256, rows.stop - at))
                cosine = vectors(part.column("text"), idf) @ centres.T if names else np.zeros((part.num_rows, 1))
                best = cosine.argmax(axis=1)
                score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1)
                known = part.column("has_letters").to_numpy(zero_copy_only=False) & bool(names)
                lang = [names[b] if k else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
                far = ~known | (score < (reach[best] if names else 1))
                columns = [c for n, c in zip(part.schema.names, part.columns, strict=True) if n not in ("text", "has_letters")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(far)],
                    names=[*(n for n in part.schema.names if n not in ("text", "has_letters")), "lang_pred", "score", "rejected"],
                )


def predict_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row its id, lang_pred, score (the cosine) and rejected.

    Null texts and texts without letters are ``und`` with score 0 and rejected, as is
    everything when nothing is labelled.  Other texts get the nearest language, even
    if rejected.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("has_letters"))
    id_type = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(partial(_predict, model=model), f"id {id_type}, lang_pred string, score double, rejected boolean")
    return out.withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    out = predict_languages(docs, docs.where(~held_out).select("lang", "text"))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
