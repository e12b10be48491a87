"""Token ids in length-delimited binary files, with an index for reads in any order.

A record is: payload length (uint32), masked CRC-32 of those four bytes (uint32), payload,
masked CRC-32 of the payload (uint32), all little-endian. The payload is one byte telling
whether the document has an id, one byte with the width of a token id, the document id
(int64), then the token ids. The mask rotates a checksum and adds a constant, so that data
which itself holds checksums does not match by accident.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.llm.stores import open_store, store_address
from classpulse.llm.tokens import text_encoder

HEAD = "<BBq"
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = ("doc_id long, file string, offset long, length long, n_tokens long, "
                "tokens_before long")
# Bytes of token ids handed to Spark at once.
BATCH_BYTES = 4_000_000


class CorruptRecord(ValueError):
    """A record whose lengths or checksums do not agree."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<I", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises CorruptRecord if any part of it is damaged."""
    if len(record) < 12 or struct.unpack_from("<I", record, 4)[0] != masked_crc(record[:4]):
        raise CorruptRecord("damaged length")
    payload = record[8:-4]
    if (struct.unpack_from("<I", record)[0] != len(payload)
            or struct.unpack("<I", record[-4:])[0] != masked_crc(payload)):
        raise CorruptRecord("damaged payload")
    return payload


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them in ascending id order under ``path``.

    A null text counts as empty and a null id comes first. ``end_id`` is appended to every
    document. ``path`` must be new and reachable from every executor by pyarrow's
    file systems. A task writes one data file under a hidden name and renames it when
    complete, so a repeated task replaces its own file and leaves nothing half written. The
    offset index is a Parquet table in ``path/index``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, encoder = TaskContext.get(), text_encoder(tokenizer)
        end = np.array([] if end_id is None else [end_id], encoder.dtype)
        store, folder = open_store(path)
        name = f"part-{context.partitionId():06d}.records"
        draft = f"{folder}/.{name}-{context.taskAttemptId()}"
        at = tokens = 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(draft)
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                record = frame(struct.pack(HEAD, doc_id is not None, ids.itemsize, doc_id or 0)
                               + ids.tobytes())
                out.write(record)
                rows.append((doc_id, name, at, len(record), len(ids), tokens))
                at += len(record)
                tokens += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if k == 1 else pa.int64())
                 for k, c in enumerate(zip(*rows))],
                ["doc_id", "file", "offset", "length", "n_tokens", "tokens_before"])
        if out is not None:
            out.close()
            store.move(draft, f"{folder}/{name}")

    store_address(path)
    # The text's hash orders repeated ids and lets many rows under one id be split.
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, with ``start``: the tokens of all documents before this one."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    return index.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("tokens_before")).alias("start"),
        "file", "offset", "length")


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records that ``index`` rows point to, in the order of its partitions.

    Returns ``doc_id`` and ``start``, with ``ids``: the token ids as little-endian unsigned
    32-bit integers. Lengths and checksums are verified.
    """
    store_address(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        name, source = None, None
        rows, held = [], 0
        for batch in batches:
            for start, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, store.open_input_file(f"{folder}/{file}")
                payload = unframe(source.read_at(length, offset))
                named, width, doc_id = struct.unpack_from(HEAD, payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD)).astype("<u4")
                rows.append((doc_id if named else None, start, ids.tobytes()))
                held += ids.nbytes
                if held >= BATCH_BYTES:
                    yield _records_batch(rows)
                    rows, held = [], 0
        if source is not None:
            source.close()
        yield _records_batch(rows)

    return (index.select("start", "file", "offset", "length")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _records_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
        ["doc_id", "start", "ids"])
