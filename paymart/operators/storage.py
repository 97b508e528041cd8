"""Day-partitioned Parquet tables and the write patterns the jobs use on them.

A table is a folder of Hive-style partitions (``day=2025-10-06/``). Writes never read and
overwrite the same files in one step: a job first writes the new content of the days it
touches to its own scratch folder (which also cuts the lineage), checks it there, and only
then publishes it with Spark's dynamic partition overwrite, which replaces exactly the
day folders present in the new content and leaves every other day's files untouched.
A touched day that ends up with no rows is replaced by an empty partition.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paymart.functions.dates import as_date, day_of
from paymart.schemas import DAY, TableSpec


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema, built in the JVM (no Python rows)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _is_absent(error: AnalysisException) -> bool:
    """Whether a read failed only because its path does not exist or holds no file."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _listed_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files under ``path`` (driver-side metadata); none when it does not exist."""
    try:
        return spark.read.format("parquet").load(path).inputFiles()
    except AnalysisException as error:
        if _is_absent(error):
            return []
        raise


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of partition ``column`` that hold files under ``path``, from the file listing
    (driver-side metadata; no rows are read)."""
    files = _listed_files(spark, path)
    pattern = re.compile(rf"/{re.escape(column)}=([^/]+)/")
    return {m.group(1) for f in files for m in [pattern.search(f)] if m}


class PartitionedTable:
    """A Parquet table partitioned by one or more columns, with declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_columns: tuple[T.StructField, ...],
        sort_columns: tuple[str, ...] = (),
        spread_columns: tuple[str, ...] = (),
        bloom_columns: tuple[str, ...] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_fields = partition_columns
        self.partition_columns = tuple(f.name for f in partition_columns)
        self.sort_columns = sort_columns
        self.spread_columns = spread_columns
        # Parquet bloom filters on these columns let point lookups skip row groups; adaptive
        # sizing fits each filter to the distinct values actually written.
        self.write_options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_columns}
        if bloom_columns:
            self.write_options["parquet.bloom.filter.adaptive.enabled"] = "true"

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + list(self.partition_fields))

    # -- reading --------------------------------------------------------------------
    def read(self) -> DataFrame:
        """All rows with the partition columns; an absent table reads as empty."""
        return self._read_or_empty(self.spark.read.schema(self.stored_schema), self.path)

    def _read_or_empty(self, reader: DataFrameReader, path: str) -> DataFrame:
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if _is_absent(error):
                return empty_frame(self.spark, self.stored_schema)
            raise

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Rows whose first partition column has one of ``values``. Only those folders are
        listed and read (a glob under the base path), so the cost does not grow with the
        number of other partitions."""
        wanted = sorted({str(v) for v in values})
        if not wanted:
            return empty_frame(self.spark, self.stored_schema)
        pattern = f"{self.path}/{self.partition_columns[0]}={{{','.join(wanted)}}}"
        reader = self.spark.read.schema(self.stored_schema).option("basePath", self.path)
        return self._read_or_empty(reader, pattern)

    def rows(self) -> DataFrame:
        """All rows without the partition columns."""
        return self.read().select(*self.schema.fieldNames())

    # -- writing --------------------------------------------------------------------
    def layout(self, df: DataFrame) -> DataFrame:
        """Group rows by partition (and optional spread keys) into tasks of a sensible size,
        then sort each task by partition and sort columns, so each file holds one
        partition's rows in time order. The rebalance lets adaptive execution pack small
        days together and split a large day into several tasks and files of the advisory
        size, so file size stays bounded whatever the volume of one day."""
        keys = [*self.partition_columns, *self.spread_columns]
        return df.hint("rebalance", *keys).sortWithinPartitions(*self.partition_columns, *self.sort_columns)

    def create(self) -> None:
        """Create the table empty with its declared schema, replacing any previous content."""
        empty = empty_frame(self.spark, self.stored_schema)
        empty.write.mode("overwrite").partitionBy(*self.partition_columns).parquet(self.path)

    def arrange(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """:meth:`layout`, or only the local sort when ``df`` already comes from files of one
        partition each (then every task writes the files of its own partition)."""
        df = df.select(*self.stored_schema.fieldNames())
        if rebalance:
            return self.layout(df)
        return df.sortWithinPartitions(*self.partition_columns, *self.sort_columns)

    def write_all(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the whole table with ``df`` (which carries the partition columns)."""
        self.arrange(df, rebalance).write.mode("overwrite").options(**self.write_options).partitionBy(
            *self.partition_columns
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, binding columns by name and casting to the declared types."""
        cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.stored_schema.fields])
        self.layout(cast).write.mode("append").options(**self.write_options).partitionBy(
            *self.partition_columns
        ).parquet(self.path)

    def write_scratch(self, df: DataFrame, scratch: str, rebalance: bool = True) -> DataFrame:
        """Write ``df`` with this table's layout to a scratch folder and return it read back
        (without bloom filters: a scratch copy is read whole, never looked up)."""
        self.arrange(df, rebalance).write.mode("overwrite").partitionBy(*self.partition_columns).parquet(scratch)
        return self.spark.read.schema(self.stored_schema).parquet(scratch)

    def publish(self, scratch: str, partitions: Iterable[tuple[str, ...]] = ()) -> None:
        """Replace the partitions present in ``scratch`` with its content, and empty every
        partition listed in ``partitions`` that the scratch copy has no rows for."""
        staged = self.spark.read.schema(self.stored_schema).parquet(scratch)
        (
            staged.sortWithinPartitions(*self.partition_columns, *self.sort_columns)
            .write.mode("overwrite")
            .options(**self.write_options)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_columns)
            .parquet(self.path)
        )
        written = self._partitions_under(scratch)
        for values in partitions:
            key = tuple(str(v) for v in values)
            if key not in written:
                self.clear(key)

    def write_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the partitions present in ``df`` with its rows (rows computed from other
        tables only; a table is never overwritten from a read of itself)."""
        (
            self.arrange(df, rebalance)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_columns)
            .parquet(self.path)
        )

    def clear(self, values: tuple[str, ...]) -> None:
        """Replace one partition with an empty one (its other partitions are untouched)."""
        sub = "/".join(f"{c}={v}" for c, v in zip(self.partition_columns, values))
        empty_frame(self.spark, self.schema).write.mode("overwrite").parquet(f"{self.path}/{sub}")

    def _partitions_under(self, path: str) -> set[tuple[str, ...]]:
        files = _listed_files(self.spark, path)
        pattern = re.compile("/".join(rf"{re.escape(c)}=([^/]+)" for c in self.partition_columns) + "/")
        return {m.groups() for f in files for m in [pattern.search(f)] if m}

    def stored_partitions(self) -> set[tuple[str, ...]]:
        """Partition values that hold files in the table."""
        return self._partitions_under(self.path)


class DayTable(PartitionedTable):
    """A table partitioned by the calendar day of its time column, in a ``day`` column."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        super().__init__(
            spark,
            path,
            spec.schema,
            (T.StructField(DAY, T.DateType()),),
            sort_columns=spec.sort_columns,
            spread_columns=spec.spread_columns,
            bloom_columns=spec.bloom_columns,
        )
        self.spec = spec

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` partition column from the table's time column."""
        return df.withColumn(DAY, day_of(self.spec.time_column))

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """Rows of the given days only; only those day folders are listed and read."""
        return self.read_partitions(as_date(d).isoformat() for d in days)

    def stored_days(self) -> set[dt.date]:
        return {as_date(v[0]) for v in self.stored_partitions()}

    def publish_days(self, scratch: str, days: Iterable[dt.date]) -> None:
        """Replace the given days with the scratch copy; days without rows there become empty."""
        self.publish(scratch, [(as_date(d).isoformat(),) for d in days])

    def delete_day(self, day: dt.date | str) -> None:
        """Remove one day's rows; other days' files are not touched."""
        self.clear((as_date(day).isoformat(),))
