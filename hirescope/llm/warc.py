"""Write pages to compressed WARC archives and read them back in chunks.

Payloads travel as rows of record and chunk number, so no Python process holds a whole large
payload, in either direction. While reading, every chunk carries the byte count and SHA-1 of its
payload up to its end; the last chunk's are those of the record.

Of pages with equal payloads of at least `least_revisit` bytes, the one with the smallest page_id
is a response record and the others are revisit records without payload that refer to it. Smaller
payloads are always responses. Null payloads count as empty. Rows that repeat a page_id are
records of their own. A null page_id is kept and comes before all others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import scratch_path

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30

CHUNKS = (
    "page_id long, chunk_no long, is_last boolean, record_type string, refers_to long, "
    "url string, payload_bytes long, payload_digest string, data binary"
)
_CHUNKS_ARROW = pa.schema(
    [("page_id", pa.int64()), ("chunk_no", pa.int64()), ("is_last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())]
)


def chunked(pages: DataFrame, least_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records to write, as rows of at most chunk_bytes of payload; chunks of a record are neighbours."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("size")).distinct()
    # A null id sorts first, as min() over the pair (is known, id) does; min() alone would skip it.
    first = F.min(F.struct(F.col("page_id").isNotNull().alias("known"), "page_id")).alias("first")
    firsts = digests.groupBy("digest", "size").agg(first, F.count(F.lit(1)).alias("copies"))
    is_response = F.col("page_id").eqNullSafe(F.col("first.page_id")) | (F.col("size") < least_revisit)
    roles = digests.join(firsts.where("copies > 1"), ["digest", "size"], "left").select(
        F.col("page_id").alias("role_id"),
        "digest",
        "size",
        (F.col("copies").isNull() | is_response).alias("is_response"),
        F.col("first.page_id").alias("first_id"),
    )

    same: Column = F.col("page_id").eqNullSafe(F.col("role_id")) & (F.sha1("payload") == F.col("digest"))
    stored = F.when(F.col("is_response"), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0))
    return (
        pages.join(roles, same)
        .select("*", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk_no"))
        .select(
            "page_id",
            "url",
            "digest",
            "size",
            "is_response",
            "first_id",
            "chunk_no",
            (F.col("chunk_no") == F.col("last")).alias("is_last"),
            F.when(F.col("is_response"), F.substring("payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
            .otherwise(F.lit(b""))
            .alias("data"),
        )
    )


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _header(row: dict, captured_at: str) -> bytes:
    """The WARC header of a record, and the HTTP header that its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.0", f"WARC-Type: {'response' if row['is_response'] else 'revisit'}", f"WARC-Record-ID: {_urn(row['page_id'])}"]
    lines += [f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    lines += [f"WARC-Target-URI: {url}"] if row["url"] is not None else []
    if not row["is_response"]:
        profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        lines += [f"WARC-Refers-To: {_urn(row['first_id'])}", f"WARC-Profile: {profile}"]
    length = len(http) + (row["size"] if row["is_response"] else 0)
    return "\r\n".join([*lines, f"Content-Length: {length}", "", ""]).encode() + http


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, captured_at: str | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as archives under folder; returns (path, records) of each.

    The folder is any that pyarrow can open on all machines. Every attempt of a task writes files
    of its own, and the saved list names only those of attempts that ended well.
    """
    captured_at = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = member = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is not None and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield _listed(name, records)
                        out = None
                    if out is None:
                        name, records = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                    member.write(_header(row, captured_at))
                    records += 1
                member.write(row["data"])
                if row["is_last"]:
                    member.write(b"\r\n\r\n")
                    member.close()
        if out is not None:
            out.close()
            yield _listed(name, records)

    def _listed(name: str, records: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}], pa.schema([("path", pa.string()), ("records", pa.int64())]))

    spark = pages.sparkSession
    chunked(pages, least_revisit).mapInArrow(run, "path string, records long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all records in the listed archives; without payloads, the last chunk of each, without data."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in read_chunks(path, chunk_bytes):
                    if payloads or row["is_last"]:
                        held += len(row["data"])
                        rows.append(row if payloads else row | {"data": None})
                    if held >= 16 * chunk_bytes or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNKS_ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS_ARROW)

    files = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(files).mapInArrow(run, CHUNKS)


def read_chunks(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Stream one archive as chunk rows."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
        while stream.readline():
            fields = _fields(stream)
            left = int(fields["content-length"])
            http, size = {}, 0
            for line in iter(stream.readline, b"\r\n"):
                size += len(line)
                key, _, value = line.decode().partition(": ")
                http[key.lower()] = value.strip()
            left -= size + 2
            record = {
                "page_id": _page_of(fields["warc-record-id"]),
                "record_type": fields["warc-type"],
                "refers_to": _page_of(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
                "url": fields.get("warc-target-uri"),
            }
            digest, done, chunk_no = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, chunk_bytes))
                if len(data) < min(left, chunk_bytes):
                    raise EOFError(f"{path} ends inside the record of page {record['page_id']}")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                so_far = base64.b32encode(digest.digest()).decode()
                if record["record_type"] == "revisit":
                    done, so_far = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                elif not left and f"sha1:{so_far}" != fields["warc-payload-digest"]:
                    raise ValueError(f"{path}: the payload of page {record['page_id']} does not match its digest")
                yield record | {"chunk_no": chunk_no, "is_last": not left, "payload_bytes": done, "payload_digest": so_far, "data": data}
                chunk_no += 1
                if not left:
                    break
            stream.read(4)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    for line in iter(stream.readline, b"\r\n"):
        key, _, value = line.decode().partition(": ")
        found[key.lower()] = value.rstrip("\r\n")
    return found


def archive_records(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder, read them back and describe every record."""
    archives = write_archives(pages, scratch_path(spark, "archives"))
    records = read_archives(archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
