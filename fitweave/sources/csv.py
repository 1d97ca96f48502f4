"""UTF-8 CSV with a header: a lossless writer and reader pair.

Cells can hold JSON with quotes, commas and colons, Korean text, padding and
empty strings.  Spark's defaults trim padding when writing and cut quoted
JSON short when reading, so both sides set their options explicitly:

* quotes are escaped by doubling (``escape='"'``), as in RFC 4180;
* leading and trailing white space is kept on both sides;
* null is written as an empty unquoted field and an empty string as ``""``
  (Spark's defaults).  The reader hands an unquoted empty field over as a
  private marker that is then read as null, so a quoted empty field stays an
  empty string instead of also turning null;
* records may span lines (``multiLine``), so quoted newlines survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


# Stand-in for an unquoted empty field while reading (a private-use character).
_NULL_MARK = "\ue000"


def _flatten_nested(df: DataFrame) -> DataFrame:
    """CSV holds flat values only: nested columns become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 CSV part files with a header row, no index column."""
    (_flatten_nested(df).write.mode(mode).options(**_COMMON)
     .option("nullValue", "").csv(path))


def read_csv(spark: SparkSession, path: str,
             schema: StructType | str | None = None) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header).

    Give a schema in production; without one, types are inferred.
    """
    reader = (spark.read.options(**_COMMON).option("multiLine", "true")
              .option("nullValue", _NULL_MARK).option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option(
        "inferSchema", "true")
    return reader.csv(path)
