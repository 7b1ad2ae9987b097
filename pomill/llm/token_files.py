"""A file format for token ids: fixed-size blocks, split into byte planes, each plane compressed.

Most ids are small, so their high bytes are nearly constant. A block of ids is
transposed: all first bytes, then all second bytes, and so on, and each plane
is compressed with zstandard by itself. The files are Parquet, so any store
Spark writes to will do. A row is a chunk: a run of whole documents in
ascending ``doc_id`` order with its index (the documents' ids and lengths, the
tokens before the chunk in its file, the length of each block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomill.llm.batches import text_slices
from pomill.llm.tokens import loaded

BLOCK_IDS = 65_536
_CHUNK = "part int, chunk int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, block_lengths array<int>, planes array<binary>"
_CHUNK_ARROW = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("block_lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary())),
])
_DOC_ARROW = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_blocks(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[list[int], list[bytes]]:
    """Block lengths, and four compressed byte planes for each block."""
    zstd = zstandard.ZstdCompressor(level=1)
    blocks = [ids[i : i + block] for i in range(0, len(ids), block)]
    planes = [zstd.compress(np.ascontiguousarray(p).tobytes()) for b in blocks for p in b.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [len(b) for b in blocks], planes


def unpack_blocks(lengths: list[int], planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack_blocks` was given."""
    zstd = zstandard.ZstdDecompressor()
    out = np.empty((sum(lengths), 4), np.uint8)
    at = 0
    for i, n in enumerate(lengths):
        for k in range(4):
            out[at : at + n, k] = np.frombuffer(zstd.decompress(planes[4 * i + k]), np.uint8)
        at += n
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null: empty), end each document with ``end_id`` and write the files to ``path``.

    Documents are range-partitioned and sorted by ``doc_id``, so the files hold
    them in ascending order. Rows with equal ids are all kept.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for chunk, batch in enumerate(text_slices(batches)):
            encoded = [x + end for x in loaded(spec.value).encode(batch.column("text").to_pylist())]
            ids = np.frombuffer(b"".join(encoded), "<u4")
            blocks, planes = pack_blocks(ids)
            row = [part, chunk, before, len(ids), batch.column("doc_id").to_pylist(), [len(x) // 4 for x in encoded], blocks, planes]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _CHUNK_ARROW.types)], schema=_CHUNK_ARROW)
            before += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _CHUNK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers, the end id included.
    """
    chunks = spark.read.schema(_CHUNK).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c = batch.slice(row, 1).to_pylist()[0]
                raw = memoryview(unpack_blocks(c["block_lengths"], c["planes"])).cast("B")
                ends = np.cumsum(c["lengths"])
                starts = ends - c["lengths"]
                ids = [bytes(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([c["part"]] * len(ids), pa.int32()), pa.array(c["doc_ids"], pa.int64()),
                    pa.array(starts + c["part_start"], pa.int64()), pa.array(c["lengths"], pa.int64()), pa.array(ids, pa.binary()),
                ], schema=_DOC_ARROW)

    # One row for each written file, so it may be broadcast.
    totals = chunks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    docs = chunks.mapInArrow(decode, "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
