"""Token ids as length-delimited binary records with a separate offset index.

A record is an 8-byte length, the masked checksum of these bytes, the payload
and its masked checksum; all integers are little-endian. The payload is the
document's id (8 bytes) and its token ids, 2 or 4 bytes each. Files hold
documents in ascending id order. The index, a Parquet table beside them, gives
each record's file and offset, so that readers can fetch records in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import checkpoint_root, ship_package
from .tokens import END_ID, in_small_batches, word_encoder

INDEX = "doc_id long, file string, offset long, n_tokens long"
NO_ID = -(1 << 63)
_HEAD = struct.Struct("<QI")


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length).to_bytes(4, "little"), payload,
                     masked_checksum(payload).to_bytes(4, "little")))


def read_record(stream) -> bytes | None:
    """The next payload of an open file, or None at its end; damaged records raise ``ValueError``."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked_checksum(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    length = _HEAD.unpack(head)[0]
    body = stream.read(length + 4)
    if len(body) < length + 4 or masked_checksum(body[:length]) != int.from_bytes(body[length:], "little"):
        raise ValueError("damaged record")
    return body[:length]


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, width: int = 2) -> DataFrame:
    """Tokenize whole texts into record files in the new ``folder`` and return the index written there.

    ``folder`` is on storage that all executors share. ``tokenizer`` is the
    content of a tokenizer file; ``width`` is 2 for vocabularies of up to
    65,536 ids, else 4. Each document ends with id 2. A NULL text counts as
    empty; a NULL id is written as the least 64-bit integer and comes first. A
    task writes under a name of its own and renames the file when it is whole,
    so repeated tasks do no harm.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(tokenizer)
    end = END_ID.to_bytes(width, "little")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}.rec"
        draft, encoder, offset, out = f"{root}/_{task.taskAttemptId()}-{name}", word_encoder(sent.value, width), 0, None
        for batch in in_small_batches(batches):
            ids = batch.column(0).to_pylist()
            out = out or store.open_output_stream(draft)
            offsets, lengths = [], []
            for doc_id, body in zip(ids, encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                record = frame(doc_id.to_bytes(8, "little", signed=True) + body + end)
                out.write(record)
                offsets.append(offset)
                lengths.append(len(body) // width + 1)
                offset += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["doc_id", "file", "offset", "n_tokens"])
        if out:
            out.close()
            store.move(draft, f"{root}/{name}")

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    index = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str, width: int = 2) -> DataFrame:
    """Read the files back, in order: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers.
    """
    ship_package(index.sparkSession)
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("start"))

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                    more = True
                    while more:
                        rows = []
                        while len(rows) < 10_000 and (more := (payload := read_record(stream)) is not None):
                            ids = np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4")
                            rows.append((int.from_bytes(payload[:8], "little", signed=True), start, len(ids), zlib.crc32(ids)))
                            start += len(ids)
                        columns = list(zip(*rows)) or [[]] * 4
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The rows are few and small but stand for whole files, so their number of partitions must not be left to their size.
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_folder(spark: SparkSession, name: str) -> str:
    """The full address of a new folder in the session's shared checkpoint folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")
    full = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return re.sub("^file:/+", "file:///", full)
