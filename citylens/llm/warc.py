"""WARC archives of web pages, written from and read back as a table of payload chunks.

A payload of any size is a run of rows ``(page_id, chunk_no, data)``, so neither writing nor
reading needs it in one piece.  Reading carries the SHA-1 state from chunk to chunk: every row
has the digest of the payload up to its own end, the last one that of the whole.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.frames import python_ready, saved
from citylens.session import scratch_dir
from citylens.sources.filesystem import open_fs

CHUNK_BYTES = 1 << 18
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
CHUNK_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                "chunk_no int, is_last boolean, data binary, running_digest string")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_plan(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` as records: ``page_id, url, payload, payload_bytes, digest, refers_to``.

    Of equal payloads of at least ``revisit_bytes`` the one with the largest page_id is kept
    whole and the others refer to it.  Only digests are compared across pages.  Rows of one
    page_id with different payloads are told apart by their digests.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = (rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("digest", F.sha1("payload")))
    small = rows.select("page_id", "payload_bytes", "digest")
    small = saved(pages.sparkSession, small, "payload_digests")
    owner = (small.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("owner"), F.count("*").alias("copies")).where("copies > 1"))
    refers = (small.where(F.col("payload_bytes") >= revisit_bytes).join(owner, "digest")
              .where("page_id < owner").groupBy("page_id", "digest").agg(F.max("owner").alias("refers_to")))
    return (rows.join(refers, ["page_id", "digest"], "left")
            .select("page_id", "url", "payload", "payload_bytes", "digest", "refers_to"))


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each stored payload; an empty or referring record has one empty chunk."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(F.lit(0))
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0)).cast("int")
    data = F.when(F.col("refers_to").isNull(), F.substring(
        "payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).otherwise(F.lit(b""))
    return (records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last)))
            .select("page_id", "url", "refers_to", "payload_bytes", "digest", "chunk_no", data.alias("data")))


def write_archives(chunks: DataFrame) -> DataFrame:
    """Write records from their chunks, which must follow each other within a partition.

    Each task writes one archive, a gzip member per record; returns ``(path, n_records)``.
    """
    spark = python_ready(chunks)
    return saved(spark, chunks.mapInArrow(partial(_write_batches, folder=scratch_dir(spark, "warc")),
                                          "path string, n_records long"), "archive_list")


def record_id(page_id: int | None) -> str:
    """Stable record identifier of a page."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _header(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    stored = 0 if revisit else row["payload_bytes"]
    url = "".join(c for c in row["url"] or "" if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_id(row['page_id'])}", f"WARC-Target-URI: {url}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{row['digest']}",
             "Content-Type: text/html", f"Content-Length: {stored}", f"X-Payload-Length: {row['payload_bytes']}"]
    lines += [f"X-Page-ID: {row['page_id']}"] if row["page_id"] is not None else []
    lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {record_id(row['refers_to'])}",
              f"X-Refers-To-Page: {row['refers_to']}"] if revisit else []
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "replace")


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str):
    path, target, member, n = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None, None, 0
    for whole in batches:
        for first in range(0, whole.num_rows, 64):
            for row in whole.slice(first, 64).to_pylist():
                if target is None:
                    files, inner = open_fs(path)
                    files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    target = files.open_output_stream(inner)
                if row["chunk_no"] == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    member = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=1, mtime=0)
                    member.write(_header(row))
                    n += 1
                member.write(row["data"])
    if target:
        member.write(b"\r\n\r\n")
        member.close()
        target.close()
        yield pa.record_batch([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])


def read_archives(spark: SparkSession, archives: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                  with_data: bool = True) -> DataFrame:
    """The chunk rows of ``archives(path)``, see ``CHUNK_SCHEMA``.

    A record without stored payload has one row, whose digest is the one that it declares.
    A stored payload whose bytes do not give the declared digest stops the job.
    """
    spread = archives.select("path").repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInArrow(partial(_read_batches, size=chunk_bytes, with_data=with_data), CHUNK_SCHEMA)


def _read_batches(batches: Iterator[pa.RecordBatch], size: int, with_data: bool):
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(),
             pa.binary(), pa.string()]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, held = [], 0
            for row in read_records(path, size):
                held += len(row[7]) + 500
                rows.append(row if with_data else (*row[:7], None, row[8]))
                if held >= 8 << 20:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_records(path: str, size: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of one archive; at most ``size`` payload bytes are in memory at a time."""
    files, inner = open_fs(path)
    with files.open_input_stream(inner) as raw, gzip.GzipFile(fileobj=raw) as source:
        while source.readline():
            fields = {}
            while line := source.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            left, chunk_no, state = int(fields["Content-Length"]), 0, hashlib.sha1()
            page, refers = (int(v) if (v := fields.get(k)) else None for k in ("X-Page-ID", "X-Refers-To-Page"))
            declared = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            start = (page, fields["WARC-Target-URI"], fields["WARC-Type"], refers, int(fields["X-Payload-Length"]))
            while True:
                data = source.read(min(size, left))
                left -= len(data)
                state.update(data)
                digest = state.hexdigest() if refers is None else declared
                if not left and digest != declared or left and not data:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                yield (*start, chunk_no, not left, data, digest)
                chunk_no += 1
                if not left:
                    break
            source.read(4)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` to archives and describe what they hold.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record.  A
    null html is an empty payload; rows without page_id are stored but never referred to.
    """
    archives = write_archives(payload_chunks(record_plan(pages)))
    chunks = read_archives(pages.sparkSession, archives, with_data=False)
    return chunks.where("is_last").select(
        "page_id", "payload_bytes", F.col("running_digest").alias("payload_digest"), "record_type", "refers_to")
