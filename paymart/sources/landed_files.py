"""Landed chunk files, kept in one folder per business day so that a day can be removed whole.

The folder belongs to the run that stores the files; only files stored by that run are ever
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.dates import as_date
from paymart.operators.run_files import RunFolder
from paymart.operators.storage import PartitionedTable
from paymart.schemas import LANDING_LINES

FILE_KEY = ["table_name", "business_day", "source_file"]


class LandedFiles:
    """The chunk files one run stored: ``business_day=.../file=<digest of table and name>/``."""

    def __init__(self, run: RunFolder) -> None:
        self.run = run
        record = T.StructType([f for f in LANDING_LINES.fields if f.name != "business_day"])
        partitions = (T.StructField("business_day", T.DateType()), T.StructField("file", T.StringType()))
        self.table = PartitionedTable(run.spark, run.folder("landed"), record, partitions, sort_columns=("line_no",))

    def store(self, lines: DataFrame) -> None:
        """Write landed records, each chunk file to a folder of its own."""
        name = F.sha1(F.to_json(F.struct("table_name", "source_file")))
        self.table.write_all(lines.withColumn("file", name))

    def read(self) -> DataFrame:
        """Every record of the files that are there."""
        return self.table.read().select(*LANDING_LINES.fieldNames())

    def remove_days(self, days) -> None:
        """Delete all files of the given business days."""
        for day in days:
            self.run.remove(f"{self.table.path}/business_day={as_date(day).isoformat()}")
