"""JSON feed files: one JSON array of flat objects per file.

Feed services deliver a JSON array per request.  The writer lands rows as such
files of bounded size; the reader parses them with a declared schema in
which measures stay text, so values like ``'n/a'`` survive for validation.
Whole-file JSON is not splittable, so each file is one task's work.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitweave import schemas

# Microsecond timestamps with an explicit offset, on both sides.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_arrays(df: DataFrame, path: str, mode: str = "overwrite", max_bytes: int = 32 << 20,
                      compression: str = "none") -> None:
    """Write ``df`` as files that each hold one JSON array of flat objects.

    Objects are dealt to arrays by their bytes: none is larger than ``max_bytes``,
    unless a single object is. Spark's ``to_json`` renders them (nulls omitted, empty
    strings kept); only the framing runs in Python. ``read_json_feed`` also reads files
    written with a ``compression`` such as gzip.
    """

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 2
        for batch in batches:
            for text in batch.column("_json").to_pylist():
                n = len(text.encode()) + 2
                if held and size + n > max_bytes:
                    yield pa.record_batch({"value": ["[" + ",\n".join(held) + "]"]})
                    held, size = [], 2
                held.append(text)
                size += n
        if held:
            yield pa.record_batch({"value": ["[" + ",\n".join(held) + "]"]})

    objects = df.select(F.to_json(F.struct(*df.columns),
                                  {"timestampFormat": TIMESTAMP_FORMAT}).alias("_json"))
    # One row is one array, and one row goes into each file.
    objects.mapInArrow(frame, "value string").write.mode(mode).option("maxRecordsPerFile", 1).text(
        path, compression=compression)


def read_json_feed(spark: SparkSession, path: str,
                   schema: StructType = schemas.FEED, multi_line: bool = True) -> DataFrame:
    """Read feed JSON with a declared schema (measures as strings).

    ``multi_line`` reads whole-file arrays; set it to False for JSON Lines,
    which Spark can split inside a file.
    """
    return (spark.read.schema(schema)
            .option("multiLine", "true" if multi_line else "false")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .json(path))
