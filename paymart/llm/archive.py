"""Web archives (WARC) with records compressed one by one under a shared dictionary.

Each file starts with a Zstandard dictionary, built from records of the file, in a skippable
frame; every record is a frame of its own. Any record can be read without the ones before it,
yet small pages compress as if they were stored together.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.session import new_work_dir
from paymart.sources.tables import table_path

# First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records a file's dictionary is built from, and the most bytes taken of each.
SAMPLED_RECORDS = 200
SAMPLED_BYTES = 16 << 10
# Payloads from this size on are stored once; later copies only refer to the stored one.
MIN_SHARED_BYTES = 1000

WARC_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
WARC_COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
# Records handed to Spark together when archives are read.
RECORDS_AT_ONCE = 256


def plan_records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``payload`` and ``refers_to``: the largest
    page_id with an equal payload of 1000 bytes or more, if that is another page."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    shared = (
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    stored = F.when(F.col("stored") != F.coalesce("page_id", F.lit(-1)), F.col("stored"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", stored.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One archive record: HTTP headers, and the payload unless it is stored elsewhere."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the samples, or made of them where they are too few."""
    samples = [sample[:SAMPLED_BYTES] for sample in samples]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT)


def _writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload", "digest", "refers_to"]
        records = (
            _record(*(value.as_py() for value in row)) for batch in batches for row in zip(*(batch[n] for n in names), strict=True)
        )
        first = list(islice(records, SAMPLED_RECORDS))
        if not first:
            return
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        shared = _dictionary(first)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        count = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            content = shared.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for part in (first, records):
                for record in part:
                    out.write(compressor.compress(record))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["file", "records"])

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one archive per task below ``folder``, which all executors must reach.

    Returns ``file`` and the number of ``records``. A task that runs again writes a new file,
    and only files named in the result belong to it. An empty table writes no file."""
    return plan_records(pages).mapInArrow(_writer(folder), "file string, records long").checkpoint()


def _records(stream: zstandard.ZstdDecompressionReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record."""
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not (more := stream.read(1 << 16)):
                return
            held += more
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        need = end + 4 + int(headers["Content-Length"]) + 4
        parts, have = [held], len(held)
        while have < need:
            parts.append(stream.read(max(1 << 16, need - have)))
            have += len(parts[-1])
            if not parts[-1]:
                raise EOFError("the archive ends within a record")
        held = b"".join(parts)
        yield headers, held[end + 4 : need - 4]
        held = held[need:]


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    """A record as listed: size and digest of a stored payload are those of the bytes read back,
    those of a revisit are in its headers."""
    head, payload = block.split(b"\r\n\r\n", 1)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = headers["WARC-Type"] == "response"
    if stored:
        size = len(payload)
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    else:
        size = int(dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])["Content-Length"])
    refers_to = _page(headers.get("WARC-Refers-To"))
    return _page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], refers_to, payload if stored else None


def _reader(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = dict(zip(WARC_COLUMNS, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()], strict=True))

    def rows_of(file: str) -> Iterator[tuple]:
        store, path = FileSystem.from_uri(file)
        with store.open_input_stream(path) as data:
            _, size = struct.unpack("<II", data.read(8))
            shared = zstandard.ZstdCompressionDict(data.read(size))
            stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True)
            for headers, block in _records(stream):
                yield _row(headers, block)[: len(columns)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = rows_of(file)
                while some := list(islice(rows, RECORDS_AT_ONCE)):
                    values = zip(columns, zip(*some, strict=True), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(list(v), types[name]) for name, v in values], columns)

    return read


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per record of the archives in column ``file``: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload), ``record_type`` and ``refers_to``; with ``payloads``
    also the ``payload``, null for revisits. A stored payload that doesn't match its digest stops
    the read."""
    schema = f"{WARC_SCHEMA}, payload binary" if payloads else WARC_SCHEMA
    # A given number of tasks, since Spark would join tasks that only seem small by their file names.
    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(_reader(WARC_COLUMNS if payloads else WARC_COLUMNS[:-1]), schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all stored pages and lists the records read back from the archives.

    A null html is an empty payload. Pages that repeat a page_id get a record each."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return read_archives(write_archives(pages, new_work_dir(spark, "archives")))
