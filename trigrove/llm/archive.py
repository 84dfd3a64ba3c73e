"""Web archives: pages written as WARC records, found again through an index.

Every task writes its pages to one archive of separately compressed records and
returns an index row for each: file, offset, length, URL and digest. Reading
starts from the index. The rows wanted are sorted by position, neighbouring
ranges are joined to one read, and nothing else of an archive is touched.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.llm.columns import MAX_BROADCAST_IDS
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.session import materialize, scratch_path

# Payloads below this size are always stored in full.
MIN_SHARED_BYTES = 100
# Ranges with a smaller gap are read at once, up to the size of one read.
MAX_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
# Bytes of an archive that one reading task takes.
SECTION = 64 * 1024 * 1024

INDEX = (
    "page_id long, path string, offset long, length long, url string, digest string, record_type string"
)
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def _line(value: object) -> str:
    """A header value: control characters would end the line."""
    return "".join(" " if ord(c) < 32 or ord(c) == 127 else c for c in str(value))


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One WARC record, compressed on its own. With ``first`` it is a revisit of
    that page's response, which has the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if first is not None else payload)
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_line(url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page is not None:
        headers.append(f"X-Page-ID: {page}")
    if first is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"X-Refers-To-Page-ID: {first}")
    return gzip.compress("\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, full payload size and stored payload of a record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return headers, int(size[16:]), payload


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Writes every page to archives in ``folder`` and returns the stored index.

    Null payloads are empty. Of equal payloads of at least ``MIN_SHARED_BYTES``,
    the page with the smallest key is a response and the others revisit it. A page
    without key is always a response. A retried task writes a new archive, and the
    index names only archives of tasks that finished. ``folder`` must be one that
    pyarrow can open on every executor (a local path shared by all, HDFS, S3, GCS).
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    large = rows.filter((F.length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
    shared = materialize(
        large.groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.col("digest").alias("shared_digest"), "first"),
        "shared-payloads",
    )
    known = rows.join(
        bounded_broadcast(shared, MAX_BROADCAST_IDS),
        (F.col("digest") == F.col("shared_digest")) & (F.col("page_id") != F.col("first")),
        "left",
    ).select("page_id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(path, compression=None)
                data = record(*row.values())
                out.write(data)
                kind = "response" if row["first"] is None else "revisit"
                index.append((row["page_id"], path, offset, len(data), row["url"], row["digest"], kind))
                offset += len(data)
            yield _batch(index, INDEX)
        if out:
            out.close()

    return materialize(known.mapInArrow(write, INDEX), "archive-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.record_batch(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields],
    )


def joined_ranges(rows: Iterator[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Neighbouring index rows as ranges to read: path, start, end and rows."""
    path, start, end, inside = None, 0, 0, []
    for row in rows:
        last = row["offset"] + row["length"]
        if inside and (row["path"] != path or row["offset"] - end > MAX_GAP or last - start > MAX_READ):
            yield path, start, end, inside
            inside = []
        if not inside:
            path, start, end = row["path"], row["offset"], last
        inside.append(row)
        end = max(end, last)
    if inside:
        yield path, start, end, inside


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of an index name, from archives in ``folder``.

    One row per index row: ``page_id``, ``url``, ``record_type``, ``refers_to`` (of a
    revisit), ``payload_bytes``, ``payload_digest`` and ``payload`` (null for a
    revisit). Size and digest of a response are those of the bytes read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        opened, file = None, None
        for path, start, end, inside in joined_ranges(rows):
            if path != opened:
                opened, file = path, store.open_input_file(path)
            data, out = file.read_at(end - start, start), []
            for row in inside:
                at = row["offset"] - start
                headers, size, payload = parse(data[at : at + row["length"]])
                first, page = headers.get("X-Refers-To-Page-ID"), headers.get("X-Page-ID")
                if first is None:
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    payload, digest = None, headers["WARC-Payload-Digest"].removeprefix("sha256:")
                out.append(
                    (
                        None if page is None else int(page),
                        headers["WARC-Target-URI"],
                        headers["WARC-Type"],
                        None if first is None else int(first),
                        size,
                        digest,
                        payload,
                    )
                )
            yield _batch(out, RECORDS)

    section = F.floor(F.col("offset") / SECTION)
    wanted = selected.select("path", "offset", "length", section.alias("section"))
    # Rows of the index are tiny, so Spark would merge them into one task: the number of
    # tasks goes by the bytes to be read.
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-size // SECTION), selected.sparkSession.sparkContext.defaultParallelism)
    ordered = wanted.repartition(tasks, "path", "section")
    return ordered.sortWithinPartitions("path", "offset").mapInArrow(read, RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared checkpoint folder."""
    folder = scratch_path(pages.sparkSession, "archives")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
