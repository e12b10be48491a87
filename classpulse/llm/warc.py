"""Writing pages to WARC archives, and reading archives in byte ranges.

Archives are ``.warc.gz`` files in which every record is a gzip member of its own. A page
whose payload was already stored is written as a revisit record, which has no payload.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.stores import open_store, store_address

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string, payload binary")
READ_BYTES = 1 << 20
FEED_BYTES = 1 << 14
# Payload bytes handed to Spark at once.
BATCH_BYTES = 8_000_000


class DamagedArchive(ValueError):
    """A record that starts well and cannot be read to its end."""


def record_id(page_id: int | None) -> str:
    """A version 8 UUID that holds the page id."""
    bits = (page_id or 0) & (1 << 64) - 1
    high = f"{bits >> 16:012x}"
    return f"urn:uuid:{high[:8]}-{high[8:]}-8{page_id is not None:03x}-8000-{bits & 0xFFFF:012x}"


def page_of(record: str | None) -> int | None:
    """The page id in a record id made by ``record_id``; null for any other."""
    found = re.search(r"([0-9a-f]{8})-([0-9a-f]{4})-8001-8000-0{8}([0-9a-f]{4})>?$", record or "")
    if not found:
        return None
    bits = int("".join(found.groups()), 16)
    return bits - (1 << 64) if bits >> 63 else bits


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One compressed record: a revisit where ``refers_to`` is set, else a response."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{record_id(page_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        # Leaves valid addresses as they are.
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if revisit:
        head += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
               least_revisit: int = 1000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest id holds the payload and the others refer to it. Rows repeated under that id
    all hold it, as do pages that share a payload and have no id. A null html counts as empty.
    No pages leave an empty folder.

    ``path`` must be reachable from every executor by pyarrow's file systems. A task
    writes one archive under a hidden name and renames it when complete.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, folder = open_store(path)
        name = f"part-{context.partitionId():06d}.warc.gz"
        draft = f"{folder}/.{name}-{context.taskAttemptId()}"
        out, records = None, 0
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(folder)
                out = store.open_output_stream(draft)
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(encode_record(page_id, url, html.encode(), digest, refers_to, date))
            records += batch.num_rows
        if out is not None:
            out.close()
            store.move(draft, f"{folder}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([records], pa.int64())], ["records"])

    store_address(path)
    html = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    holders = (known.where(F.octet_length("html") >= least_revisit).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1"))
    (known.join(holders, "digest", "left")
     .select("page_id", "url", "html", "digest",
             F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))
     .mapInArrow(write, "records long").write.format("noop").mode("overwrite").save())
    # Without any page no task has made the folder, and readers need it.
    spark = pages.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


class ByteWindow:
    """Reads a file forwards in large steps and serves small pieces of it."""

    def __init__(self, source):
        self.source, self.at, self.held = source, 0, b""

    def read(self, at: int, length: int) -> bytes:
        """Up to ``length`` bytes from ``at``; fewer only at the end of the file."""
        if not self.at <= at <= at + length <= self.at + len(self.held):
            self.at, self.held = at, self.source.read_at(max(length, READ_BYTES), at)
        return self.held[at - self.at:at - self.at + length]


def read_member(window: ByteWindow, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and where it ends; None if there is none."""
    unpacker, parts, known, start = zlib.decompressobj(31), [], False, at
    while not unpacker.eof:
        fed = window.read(at, FEED_BYTES)
        at += len(fed)
        try:
            parts.append(unpacker.decompress(fed))
        except zlib.error as error:
            if known:
                raise DamagedArchive(f"record at byte {start}") from error
            return None
        if not known:
            begun = b"".join(parts)
            if not begun.startswith(b"WARC/"[:len(begun)]):
                return None
            known = len(begun) >= 5
        if not fed and not unpacker.eof:
            if known:
                raise DamagedArchive(f"record at byte {start} is cut off")
            return None
    return (b"".join(parts), at - len(unpacker.unused_data)) if known else None


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """The records that start at a byte from ``start`` to before ``end``.

    Looks for gzip's first bytes, and takes a place for a record only if the member there
    decodes to a WARC header, since those bytes also occur inside compressed data. The
    last record is read past ``end``; the range after leaves it out, as it starts before.
    """
    window, at = ByteWindow(source), start
    while at < end:
        seen = window.read(at, FEED_BYTES)
        found = seen.find(GZIP_MAGIC)
        if found < 0:
            if len(seen) < len(GZIP_MAGIC):
                return
            at += len(seen) - len(GZIP_MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        member = read_member(window, at)
        if member is None:
            at += 1
        else:
            record, at = member
            yield record


def parse_record(record: bytes) -> tuple:
    """A record as a row of ``READ_SCHEMA``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    return (page_of(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind,
            page_of(fields.get("warc-refers-to")),
            int(_fields(http).get("content-length", len(payload))),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            None if kind == "revisit" else payload)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all ``.warc.gz`` files under ``path``, in ranges of ``split_bytes``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` as the record states them, and ``payload``, null for revisits.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(file)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for record in records_in(source, start, min(start + split_bytes, length)):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held >= BATCH_BYTES:
                            yield _rows_batch(rows)
                            rows, held = [], 0
                yield _rows_batch(rows)

    store_address(path)
    ranges = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
              .select("path", "length", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)),
                  F.lit(split_bytes).cast("long"))).alias("start")))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, READ_SCHEMA)


def _rows_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [part.split()[0] for part in READ_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)
