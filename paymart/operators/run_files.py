"""Files that a run makes for itself, and the record that lets a stopped publish be resumed.

Every run writes its intermediate copies below one folder of its own and removes that folder
when it ends. Before a run replaces days of a stored table it leaves a publish note beside
the table. A note that is still there when the next run starts means that the run stopped
half-way: the next run repeats the publish from the stopped run's finished copy, which is
safe to do any number of times. It marks the note as settled instead of deleting anything,
since those files are not its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


SETTLED = ".settled"


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    where = hadoop.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none when it does not exist."""
    fs, where = _file_system(spark, path)
    if not fs.exists(where):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isDirectory())


class RunFolder:
    """A folder that this run makes and removes: ``<root>/_scratch/<label>-<run id>``. The run
    id is a new one unless it is given."""

    def __init__(self, spark: SparkSession, root: str, label: str, run_id: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        run_id = uuid.uuid4().hex[:12] if run_id is None else run_id
        self.name = f"{label}-{run_id}".rstrip("-")
        self.path = f"{self.root}/_scratch/{self.name}"
        self.keep = False

    def folder(self, name: str) -> str:
        """Location of one intermediate table of the run."""
        return f"{self.path}/{name}"

    def __enter__(self) -> RunFolder:
        return self

    def __exit__(self, *stopped) -> None:
        """Remove the run's files, unless a publish that reads them is unfinished."""
        if not self.keep:
            self.remove(self.path)

    def remove(self, path: str) -> None:
        """Delete a file or folder that this run wrote."""
        fs, where = _file_system(self.spark, path)
        fs.delete(where, True)


class PublishNote:
    """Says that a table's days are being replaced with a run's finished copy."""

    def __init__(self, run: RunFolder, table: str) -> None:
        self.run = run
        self.path = f"{notes_folder(run.root, table)}/{run.name}"

    def write(self, days: list[str]) -> None:
        spark = self.run.spark
        self.run.keep = True
        spark.createDataFrame([(d,) for d in days], "day string").coalesce(1).write.parquet(self.path)

    def remove(self) -> None:
        self.run.remove(self.path)
        self.run.keep = False


def notes_folder(root: str, table: str) -> str:
    return f"{root}/_publishing/{table}"


def unfinished(spark: SparkSession, root: str, table: str) -> list[tuple[str, str, list[str]]]:
    """Publishes of ``table`` that stopped half-way: their note, the folder of the run that
    stopped and the days it was replacing. A note without its success file was itself cut
    off, so nothing had been replaced yet."""
    found = []
    folder = notes_folder(root, table)
    names = subfolders(spark, folder)
    for name in [n for n in names if not n.endswith(SETTLED)]:
        note = f"{folder}/{name}"
        if exists(spark, f"{note}/_SUCCESS") and not exists(spark, f"{note}{SETTLED}/_SUCCESS"):
            days = [r.day for r in spark.read.schema("day string").parquet(note).collect()]
            found.append((note, f"{root}/_scratch/{name}", sorted(days)))
    return found


def settle(spark: SparkSession, note: str) -> None:
    """Mark a resumed publish as complete."""
    spark.range(1).write.mode("overwrite").parquet(f"{note}{SETTLED}")
