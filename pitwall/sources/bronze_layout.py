"""Bronze stored as one Parquet file per round and session.

Older loads wrote ``season=YYYY/round=NN/laps.parquet`` (races) and
``.../sprint_laps.parquet`` (sprints).  Each file has the columns and number types
that its session happened to have: a lap number is a whole number in one and a double
in the next, and a column without any value may have no type at all.  One Parquet scan
can't read such files together.  So each task opens its own files, which are small, and
brings their columns to the declared types before Spark sees them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.schemas import LAP_FEED_SCHEMA


def _typed_files(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of whole files; nulls where a file lacks a column."""
    for batch in batches:
        for content in batch.column("content"):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            held = set(file.schema_arrow.names)
            for rows in file.iter_batches(columns=[n for n in schema.names if n in held]):
                # Times finer than a microsecond are cut; a number that doesn't fit its type fails.
                columns = [
                    rows.column(f.name).cast(f.type, safe=not pa.types.is_timestamp(f.type)) if f.name in held
                    else pa.nulls(rows.num_rows, f.type)
                    for f in schema
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


def read_bronze_layout(
    spark: SparkSession, root: str, suffix: str = "laps.parquet", schema: T.StructType = LAP_FEED_SCHEMA
) -> DataFrame:
    """The rows of every file under ``root`` whose name ends with ``suffix``, with the columns of ``schema``.

    Folder names are not read as columns, as the files carry their own season and
    round.  Fails if there is no such file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}").load(root)
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no bronze file ends with {suffix} under {root}")
    target = spark.createDataFrame([], schema).toArrow().schema
    return files.select("content").mapInArrow(partial(_typed_files, schema=target), schema)
