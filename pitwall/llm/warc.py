"""Reading and writing web archives (WARC) as a Spark data source.

    register_archives(spark)
    spark.read.format("warc").load("s3://bucket/crawl").where("record_type = 'response'")

Each file is one partition.  A record's headers are parsed first; if the filters on
header columns already rule it out, or payloads are not asked for (option ``payload``),
its content is passed over without being read into memory.  The writer lets every task
write a file of its own and lists the finished ones in a small commit file, so what a
lost task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

from pitwall.llm.tables import read
from pitwall.session import scratch_path

#: Columns that stand in a record's headers, and the headers' names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
_HTTP = "application/http"
#: Headers whose value stands in angle brackets.
_BRACKETED = ("warc-record-id", "warc-refers-to")
#: What a revisit must name as the reason why it has no payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


@dataclass
class WarcFile(InputPartition):
    uri: str


@dataclass
class Written(WriterCommitMessage):
    name: str


def full_uri(path: str, default_system: str) -> str:
    """The path with its scheme; without one it lies on the cluster's default file system, as for Spark."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return path
    if not path.startswith("/"):
        raise ValueError(f"name archives by a whole path, not {path!r}")
    return default_system.rstrip("/") + path


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def records(stream: io.BufferedIOBase, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[tuple[dict, bytes | None]]:
    """Headers, by lower-case name, and payloads of the records that ``wanted`` accepts by their headers."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = value[1:-1] if name in _BRACKETED and value.startswith("<") and value.endswith(">") else value
        length = int(headers["content-length"])
        if not wanted(headers):
            stream.seek(length, io.SEEK_CUR)
        elif not with_payload:
            stream.seek(length, io.SEEK_CUR)
            yield headers, None
        else:
            block = stream.read(length)
            if len(block) < length:
                raise EOFError("the archive ends within a record")
            if headers.get("content-type", "").startswith(_HTTP):
                block = block.partition(b"\r\n\r\n")[2]
            yield headers, block


class WarcReader(DataSourceReader):
    def __init__(self, path: str, options: dict):
        self.path = path
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take the filters that headers can answer; Spark applies the others."""
        for f in filters:
            name = ".".join(f.attribute) if hasattr(f, "attribute") else ""
            if name in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.filters.append((HEADERS[name].lower(), type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, headers: dict) -> bool:
        for name, kind, value in self.filters:
            own = headers.get(name)
            if own is None or kind == "EqualTo" and own != value or kind == "In" and own not in value:
                return False
            if kind == "StringStartsWith" and not own.startswith(value):
                return False
        return True

    def partitions(self):
        system, folder = _open_folder(self.path)
        if system.get_file_info(folder).type == fs.FileType.File:
            return [WarcFile(self.path)]
        names = [i.base_name for i in system.get_file_info(fs.FileSelector(folder)) if i.type == fs.FileType.File]
        commits = [n for n in names if n.startswith("_commit-")]
        if commits:
            names = [x for c in commits for x in json.loads(system.open_input_stream(f"{folder}/{c}").read())]
        files = sorted(n for n in names if n.endswith((".warc", ".warc.gz")))
        return [WarcFile(f"{self.path.rstrip('/')}/{n}") for n in files] or [WarcFile("")]

    def read(self, partition: WarcFile):
        if not partition.uri:
            return
        system, name = _open_folder(partition.uri)
        schema = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload", pa.binary())])
        with system.open_input_file(name) as raw:
            stream = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else io.BufferedReader(raw)
            rows, size = [], 0
            for headers, payload in records(stream, self._wanted, self.with_payload):
                rows.append([*(headers.get(h.lower()) for h in HEADERS.values()), payload])
                size += len(payload or b"") + 500
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def record_bytes(headers: dict[str, str | None], payload: bytes | None) -> bytes:
    """One record; a payload is wrapped as the HTTP response that brought it."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + (payload or b"")
    lines = []
    for name, value in headers.items():
        if value is not None:
            value = " ".join(value.split())
            lines.append(f"{HEADERS[name]}: " + (f"<{value}>" if HEADERS[name].lower() in _BRACKETED else value))
    if headers.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    lines += [f"Content-Type: {_HTTP}; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                payloads = batch.column("payload")
                for row, headers in enumerate(batch.select(list(HEADERS)).to_pylist()):
                    out.write(gzip.compress(record_bytes(headers, payloads[row].as_py()), 1))
        return Written(name)

    def commit(self, messages):
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_commit-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class WarcDataSource(DataSource):
    """Format ``warc``: a folder or a file of archives, plain or compressed with gzip."""

    #: Where paths without a scheme lie; ``register_archives`` takes it from the cluster.
    default_system = "file:///"

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(full_uri(self.options["path"], self.default_system), self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder")
        return WarcWriter(full_uri(self.options["path"], self.default_system))


def register_archives(spark: SparkSession) -> None:
    """Make format ``warc`` known to the session, and let Spark hand filters to it."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    spark.dataSource.register(type("ClusterWarcDataSource", (WarcDataSource,), {"default_system": default}))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: five hex digits are four digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_records(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", text_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """WARC records of pages, with each payload of at least ``least_bytes`` stored once.

    Of equal payloads the page with the largest id is the response, and the others
    are revisits that refer to it.  A null text is an empty payload.  A null id is less
    than all others; rows that share the largest id are all responses.
    """
    payload = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("target_uri"), payload.alias("payload")).withColumns(
        {"digest": sha1_base32(F.col("payload")), "n": F.octet_length("payload")}
    )
    equal = rows.where(F.col("n") >= least_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("copies"))
    named = rows.join(equal.where("copies > 1").drop("copies"), "digest", "left")
    revisits = F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last"))
    return named.select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.concat(F.lit("urn:page:"), "id").alias("record_id"),
        "target_uri", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisits, F.concat(F.lit("urn:page:"), "last")).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.col("n").cast("string").alias("payload_length"), F.when(~revisits, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and describe each from what the archives hold."""
    register_archives(spark)
    path = scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    as_records(read(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    found = spark.read.format("warc").load(path)
    response = F.col("record_type") == "response"
    id_type = read(spark, folder, "pages").schema["page_id"].dataType
    return found.select(
        F.substring_index("record_id", ":", -1).cast(id_type).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, sha1_base32(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.substring_index("refers_to", ":", -1).cast(id_type).alias("refers_to"),
    )
