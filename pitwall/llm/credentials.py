"""Finding credentials in texts, and telling live ones from copied examples.

Documentation and tutorials are full of keys that thousands of people have pasted.
A real credential belongs to one owner.  So the hash of every candidate is counted
over the whole corpus by distinct documents and owners, and a random-looking value
in few documents of few owners is reported, while a widely copied one is an example.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tables import ROW_KEY, read, store, with_row_key

#: In the order in which kinds are listed where they start at one place.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_NAMES = ("passw", "secret", "token", "api")


def _looks_random(value: str) -> bool:
    """Digits and letters of both cases, spread over many characters."""
    if not (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3.5


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each candidate, in order; places are in characters."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    found += [(m.start(), 3, m.end(), m[0]) for m in _RANDOM.finditer(text) if _looks_random(m[0])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, fields = [], []
        for r, text in enumerate(batch.column("text")):
            seen = set()
            for start, kind, end, value in candidates(text.as_py() or ""):
                place = (end - len(value), end)  # a value ends where its match ends
                row.append(r)
                fields.append((kind, start, end, hashlib.blake2b(value.encode(), digest_size=16).digest(), place in seen))
                seen.add(place)
        columns = list(zip(*fields, strict=True)) or [()] * 5
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
        rows = batch.select([*ROW_KEY, "owner"]).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
            names=[*ROW_KEY, "owner", "kind", "start", "end", "value", "again"],
        )


def find_secrets(
    docs: DataFrame, most_owners: int = 2, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
    most_documents: int = 10,
) -> DataFrame:
    """For each document its id and ``secrets``, ordered by place and kind.

    A secret has start, kind, end, n_uses, n_owners and n_documents (of its value
    anywhere) and live: at most ``most_owners`` owners and ``most_documents`` documents
    have it.  Assigned values, access keys and long hex numbers are always listed; other
    random-looking values only if they are live.  A value that several kinds match at one
    place is one use; ``again`` marks it from the second kind on.  Null and empty texts have none; a null owner is an owner; rows
    that agree in id and text are one document.
    """
    keyed = with_row_key(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(owner_column).cast("string").alias("owner")), "id", "text")
    found = store(keyed.select(*ROW_KEY, "owner", "text").mapInArrow(
        _scan, "_key_a long, _key_b int, owner string, kind int, start long, end long, value binary, again boolean"
    ))
    # Two steps, each summed before the shuffle: a value in a third of all documents is no large group.
    owners = found.groupBy("value", "owner").agg(F.count_if(~F.col("again")).alias("n")).groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_uses"))
    documents = found.groupBy("value", *ROW_KEY).agg(F.count(F.lit(1)).alias("n")).groupBy("value").agg(F.count(F.lit(1)).alias("n_documents"))
    counts = owners.join(documents, "value")
    names = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    live = (F.col("n_owners") <= most_owners) & (F.col("n_documents") <= most_documents)
    secret = F.struct("start", F.col("kind").alias("rank"), names.alias("kind"), "end", "n_uses", "n_owners", "n_documents", live.alias("live"), "again")
    listed = found.join(counts, "value").where((F.col("kind") < 3) | live).groupBy(*ROW_KEY).agg(F.sort_array(F.collect_set(secret)).alias("secrets"))
    none = F.array().cast(listed.schema["secrets"].dataType)
    return keyed.select("id", *ROW_KEY).join(listed, ROW_KEY, "left").select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s["live"] & ~s["again"])).cast("long").alias("n_live"),
    )
