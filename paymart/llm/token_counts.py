"""Token counts of documents in flat token files, found by their separators.

A flat token file is a run of 16-bit ids in which an end-of-document id closes each document;
no index says where documents begin. Files are read in blocks of equal size. Each block's
separators are found with one vectorised comparison, and a prefix scan over the blocks of a
file joins documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder
from paymart.session import new_work_dir
from paymart.sources.tables import table_path

BLOCK_TOKENS = 4 << 20
DTYPE = np.dtype("<u2")


def _writer(folder: str, vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary).ids
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        documents = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = np.frombuffer(ids_of(text.as_py() or ""), "<u4")
                    out.write(np.append(ids, END_OF_DOCUMENT).astype(DTYPE).tobytes())
                places = np.arange(documents, documents + len(batch))
                documents += len(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * len(batch)), pa.array(places), batch["doc_id"]],
                    ["file", "place", "doc_id"],
                )

    return write


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Writes the token ids of ``docs`` into flat files, one per task, below ``folder``.

    Returns ``file``, ``place`` (of the document in its file, from 0) and ``doc_id``. The
    folder must be reachable from all executors. A task that runs again writes a new file, and
    only files named in the result belong to it."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_writer(folder, vocabulary), "file string, place long, doc_id long").checkpoint()


def _file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch["file"].to_pylist():
            store, path = FileSystem.from_uri(file)
            size = store.get_file_info(path).size // DTYPE.itemsize
            firsts = range(0, size, BLOCK_TOKENS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(firsts), pa.string()), pa.array(firsts, pa.int64()), pa.array([size] * len(firsts), pa.int64())],
                ["file", "first", "size"],
            )


def _separators(separator: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["file"])
                length = min(BLOCK_TOKENS, row["size"] - row["first"])
                with store.open_input_file(path) as data:
                    ids = np.frombuffer(data.read_at(length * DTYPE.itemsize, row["first"] * DTYPE.itemsize), DTYPE)
                ends = np.flatnonzero(ids == separator) + row["first"]
                if row["first"] + length == row["size"] and ids[-1] != separator:
                    ends = np.append(ends, row["size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["first"]]), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "first", "ends"],
                )

    return find


def count_tokens(files: DataFrame, separator: int = END_OF_DOCUMENT) -> DataFrame:
    """``file``, ``place``, ``start`` and ``n_tokens`` of every document in flat token files.

    ``files`` has a column ``file``; repeated names count once. Separators are not counted, so
    two in a row mean an empty document. Ids after the last separator are a document of their
    own. Empty files have no documents."""
    blocks = files.select("file").where("file is not null").distinct().mapInArrow(_file_blocks, "file string, first long, size long")
    found = blocks.repartition("file", "first").mapInArrow(_separators(separator), "file string, first long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.withColumns(
        {
            "earlier": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)),
            "carried": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)),
        }
    )
    return scanned.select("file", "earlier", "carried", "ends", F.posexplode("ends").alias("at", "end")).select(
        "file",
        (F.col("earlier") + F.col("at")).alias("place"),
        (F.coalesce(F.get("ends", F.col("at") - 1), "carried") + 1).alias("start"),
        "end",
    ).select("file", "place", "start", (F.col("end") - F.col("start")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every stored document, by way of flat token files."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    written = write_token_files(documents, new_work_dir(spark, "tokens"), default_vocabulary())
    return written.join(count_tokens(written), ["file", "place"]).select("doc_id", "n_tokens", "file", "start")
