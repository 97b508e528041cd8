"""Writing and reading CSV chunk files of a table.

Files hold at most ``max_rows`` data rows each, every file starts with a header, text is
written exactly (no trimming; quotes doubled; line breaks kept inside quotes), NULL is an
empty field, and timestamps keep all six fractional digits. An empty input writes no file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.sources import landing

CHUNK_ROWS = 1000

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def write_chunks(df: DataFrame, path: str, max_rows: int = CHUNK_ROWS) -> bool:
    """Write ``df`` as CSV files of at most ``max_rows`` data rows, each with a header.
    Returns False, writing nothing, when ``df`` is empty."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", max_rows).csv(path)
    return True


def read_chunks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV chunk files written by :func:`write_chunks` with the declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def load_chunks(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV chunk files of ``table`` (``transactions`` or ``currencies``) under ``path``
    with the same strict field rules as landed records: one row per data record with its
    typed fields, ``source_file``, ``raw_record`` (the record as re-joined text) and
    ``parse_reason`` (NULL when it parsed).

    Every field is read as text, with the corrupt-record column, and the result is written
    once before it is split (callers persist it), since a narrow query over a CSV scan would
    only parse the columns it needs and miss malformed fields elsewhere in a record."""
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": landing.CORRUPT}
    text = spark.read.schema(landing.string_schema(table)).options(**options).csv(path)
    names = [n for n, _, _ in landing.LAYOUTS[table]]
    fields = text.select(
        F.struct(*names, landing.CORRUPT).alias("_fields"),
        F.input_file_name().alias("source_file"),
        F.coalesce(F.col(landing.CORRUPT), F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n in names])).alias("raw_record"),
    )
    return landing.type_fields(fields, table, "_fields", ["source_file", "raw_record"])
