"""Token-id files: documents in ``doc_id`` order as compressed, checksummed blocks of ids.

A file is a sequence of blocks, each readable on its own:

====================  =========================================================================
header                magic, CRC-32 of all that follows it up to the last byte, the writing task's
                      number, ids before the block in that task's files, documents, ids,
                      vocabulary size, bytes of the coded ids
documents             ids as int64, null flags as bytes, token counts as int64
coded ids             see ``token_codec``
last byte             a line feed
====================  =========================================================================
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

from linesmith.llm.record_files import read_files, write_records
from linesmith.llm.token_codec import decode, encode
from linesmith.llm.tokens import binary_column, word_tokenizer
from linesmith.llm.words import text_chunks

_HEADER, _HEADER_SIZE = "<4sIIQQQIQ", struct.calcsize("<4sIIQQQIQ")
_MAGIC, _END = b"TID2", b"\n"
#: Blocks hold about 4 MB of text each, so a file stays well below 100 MB.
BLOCKS_PER_FILE = 32


def _block(task: int, before: int, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray,
           vocabulary: int) -> bytes:
    coded = encode(ids, vocabulary)
    nulls = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
    keys = doc_ids.fill_null(0).to_numpy().astype("<i8")
    body = keys.tobytes() + nulls.tobytes() + counts.astype("<i8").tobytes() + coded
    rest = struct.pack(_HEADER, _MAGIC, 0, task, before, len(keys), len(ids), vocabulary, len(coded))[8:]
    return _MAGIC + struct.pack("<I", zlib.crc32(body, zlib.crc32(rest))) + rest + body + _END


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole ``text`` of ``docs`` (null: empty), each followed by ``end_id``.

    Files, blocks and documents are in ascending ``doc_id`` order (null first); equal ids are
    ordered by a hash of their text. Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, before = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for chunk in text_chunks(batches, "text"):
            ids, first = tokenizer.encode(chunk.column("text"), end_id)
            data = _block(task, before, chunk.column("doc_id"), ids, np.diff(first),
                          tokenizer.vocabulary)
            before += len(ids)
            yield pa.record_batch([pa.array([data], pa.binary())], ["block"])

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    write_records(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(blocks, "block binary"), "block", path, _END.decode(), BLOCKS_PER_FILE)


def _headers(content: memoryview) -> Iterator[tuple[int, tuple]]:
    """Offset and header of each block of a file."""
    at = 0
    while at < len(content):
        head = struct.unpack_from(_HEADER, content, at)
        if head[0] != _MAGIC:
            raise ValueError(f"no block begins at byte {at}")
        yield at, head
        at += _HEADER_SIZE + 17 * head[4] + head[7] + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A damaged block raises an error.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [h for x in batch.column("content") for _, h in _headers(memoryview(x.as_buffer()))]
            yield pa.record_batch([pa.array([h[2] for h in heads], pa.int64()),
                                   pa.array([h[5] for h in heads], pa.int64())], ["task", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                content = memoryview(file.as_buffer())
                for at, (_, crc, task, before, docs, n, vocabulary, size) in _headers(content):
                    body = at + _HEADER_SIZE
                    end = body + 17 * docs + size
                    if zlib.crc32(content[at + 8:end]) != crc:
                        raise ValueError(f"the block at byte {at} is damaged")
                    keys = np.frombuffer(content, "<i8", docs, body)
                    nulls = np.frombuffer(content, np.uint8, docs, body + 8 * docs).astype(bool)
                    counts = np.frombuffer(content, "<i8", docs, body + 9 * docs)
                    ids = decode(content[body + 17 * docs:end], n, vocabulary)
                    first = np.concatenate([[0], np.cumsum(counts)])
                    yield pa.record_batch(
                        [pa.array(np.full(docs, task, np.int64)), pa.array(keys, mask=nulls),
                         pa.array(before + first[:-1]), binary_column(ids.astype("<u4"), first)],
                        ["task", "doc_id", "start", "ids"])

    files = read_files(spark, path)
    # One row per writing task, so this window and broadcast stay small at any size.
    starts = (files.mapInArrow(totals, "task long, n long").groupBy("task").agg(F.sum("n").alias("n"))
              .select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before")))
    rows = files.mapInArrow(documents, "task long, doc_id long, start long, ids binary")
    return (rows.join(F.broadcast(starts), "task")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))
