"""Token ids in compact binary segments, written in document order and read back.

A segment holds the ids of whole documents in blocks of 128 values.  Each block
stores its smallest value, the differences from it at a fixed bit width that
nine tenths of them fit, and a list of the exceptions (position and full
difference).  A segment starts with an index of block starts, so any block can
be read alone.

Layout of a segment, all numbers little-endian::

    b"TRS1"  values:u32  blocks:u32
    start:u32 * blocks      first packed word of each block
    first:u32 * (blocks+1)  exceptions before each block
    least:u32 * blocks
    width:u8  * blocks
    packed words:u32        4 * width words a block
    position:u8 and difference:u32 of all exceptions

Value v of a block lies in lane v % 4, whose 32 values fill ``width`` words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.llm.encoder import runs_of_texts, shared_encoder, tokenizer_file
from trestle.session import new_shared_folder
from trestle.sources.tables import table_path

MAGIC = b"TRS1"
BLOCK = 128
LANES = 4
FITTING = 115
SEGMENT_VALUES = 1 << 19
SEGMENT = (
    "partition int, segment int, first_start long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value (0 for 0)."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values as one segment."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[: len(values)] = values
    if blocks:
        padded[len(values) :] = values[-1]
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.empty(0, np.uint32)
    table = table - least[:, None]
    fitting = np.partition(table, FITTING, axis=1)[:, FITTING] if blocks else least
    width = _bits(fitting)
    limit = (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)
    odd = table > limit[:, None]
    first = np.concatenate([[0], np.cumsum(odd.sum(axis=1))]).astype(np.uint32)
    positions, differences = np.nonzero(odd)[1].astype(np.uint8), table[odd]
    table[odd] = 0
    sizes = width.astype(np.int64) * LANES
    start = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray(table[rows].reshape(len(rows), BLOCK // LANES, LANES).transpose(1, 0, 2))
        packed = np.zeros((w, len(rows), LANES), np.uint32)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * w, 32)
            packed[word] |= lanes[i] << np.uint32(shift)
            if shift + w > 32:
                packed[word + 1] |= lanes[i] >> np.uint32(32 - shift)
        words[start[rows][:, None] + np.arange(w * LANES)] = packed.transpose(1, 0, 2).reshape(len(rows), -1)
    head = np.array([len(values), blocks], "<u4").tobytes()
    parts = (start.astype("<u4"), first.astype("<u4"), least.astype("<u4"), width, words.astype("<u4"), positions)
    return MAGIC + head + b"".join(p.tobytes() for p in parts) + differences.astype("<u4").tobytes()


def unpack(segment: bytes) -> np.ndarray:
    """The values that ``pack`` was given."""
    if segment[:4] != MAGIC:
        raise ValueError("not a token segment")
    count, blocks = np.frombuffer(segment, "<u4", 2, 4).tolist()
    at = 12

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(segment, kind, size, at)
        at += found.nbytes
        return found

    start, first, least, width = take("<u4", blocks), take("<u4", blocks + 1), take("<u4", blocks), take("u1", blocks)
    words = take("<u4", int(width.astype(np.int64).sum()) * LANES)
    odd = int(first[-1])
    positions, differences = take("u1", odd), take("<u4", odd)
    table = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        packed = words[start[rows].astype(np.int64)[:, None] + np.arange(w * LANES)]
        packed = np.ascontiguousarray(packed.reshape(len(rows), w, LANES).transpose(1, 0, 2))
        lanes = np.empty((BLOCK // LANES, len(rows), LANES), np.uint32)
        mask = np.uint32((1 << w) - 1)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * w, 32)
            lanes[i] = packed[word] >> np.uint32(shift)
            if shift + w > 32:
                lanes[i] |= packed[word + 1] << np.uint32(32 - shift)
            lanes[i] &= mask
        table[rows] = lanes.transpose(1, 0, 2).reshape(len(rows), BLOCK)
    table[np.repeat(np.arange(blocks), np.diff(first.astype(np.int64))), positions] = differences
    return (table + least[:, None]).reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text, end each with ``end_id`` and store the ids under ``path`` by ascending ``doc_id``.

    ``path`` must not exist yet.  A null text counts as empty, a null
    ``doc_id`` comes first, and equal ids follow in a fixed order of their
    texts.  Documents are never split between segments.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused; what tasks of other operators took goes back first.
        pa.default_memory_pool().release_unused()
        encoder, end = shared_encoder(shared.value), np.array([end_id], np.uint32)
        partition, number, before, held, doc_ids, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = [len(ids) + 1 for ids in held]
            values = np.concatenate([part for ids in held for part in (ids, end)])
            row = [partition, number, before, sum(lengths), list(doc_ids), lengths, pack(values)]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            names = [field.split()[0] for field in SEGMENT.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for run in runs_of_texts(batch.column(1)):
                part = batch.slice(run.start, run.stop - run.start)
                coded = encoder.encode(part.column(1))
                every, ends = coded.values.to_numpy(), coded.offsets.to_numpy()[1:-1]
                for doc_id, ids in zip(part.column(0).to_pylist(), np.split(every, ends), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids)
                    size += len(ids) + 1
                    if size >= SEGMENT_VALUES:
                        yield segment()
                        number, before, held, doc_ids, size = number + 1, before + size, [], [], 0
        if held:
            yield segment()

    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, little-endian u32)."""
    return _documents(spark, path, "ids binary", lambda ids: pa.array(ids, pa.binary()))


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of each document's ids instead of the ids."""
    return _documents(spark, path, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(x) for x in ids], pa.int64()))


def _documents(spark: SparkSession, path: str, last: str, column) -> DataFrame:
    segments = spark.read.parquet(path)
    # One number per written partition, however many documents there are.
    sizes = segments.groupBy("partition").agg(F.sum("n_tokens")).collect()
    begins, total = {}, 0
    for partition, size in sorted(sizes):
        begins[partition] = total
        total += size
    names = ["doc_id", "start", "n_tokens", last.split()[0]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["payload"]).tobytes(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"], strict=True)]
                starts = ends - lengths + row["first_start"] + begins[row["partition"]]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), column(texts)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return segments.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {last}")


def document_token_files(
    spark: SparkSession, source_dir: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 2
) -> DataFrame:
    """Store all documents' ids in the session's shared folder; place, length and checksum of each as read back."""
    path = new_shared_folder(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(source_dir, "documents")), path, tokenizer_file(tokenizer), end_id)
    return checksum_token_files(spark, path)
