"""Packing documents into training sequences of fixed capacity.

Only lengths matter for packing, and there are no more distinct lengths than
the capacity. So the plan is made from the number of pieces of each length:
pieces above a third of the capacity are matched greedily, at most two to a
sequence (the longest with the longest partner that fits), and shorter pieces,
longest first, go to the sequence with the smallest gap that holds them. A
plan entry covers all pieces of one length with ranks in a range, whatever
their number, and each piece then finds its place from its length and rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomill.llm.batches import stored, text_slices
from pomill.llm.tokens import loaded

_PIECE = "part int, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint"
_PIECE_ARROW = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("nth", pa.int64())])


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, but for the first of a longer document."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces, with ``nth``: how many pieces of its length came before it in its task."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in text_slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), loaded(spec.value).encode(batch.column("text").to_pylist())):
                ids = memoryview(ids + end)
                for k, (at, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((part, doc, k, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_ARROW.types)], schema=_PIECE_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, _PIECE)


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Place ``counts[length]`` pieces of each length; the plan and the number of sequences.

    A plan row ``(length, rank, sequence, offset)`` places the pieces of that
    length from that rank on, one to a sequence from that sequence on.
    """
    left = dict(counts)
    used = dict.fromkeys(counts, 0)
    rows: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number of sequences)
    sequences = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], sequence, offset))
        used[length] += number
        left[length] -= number

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for longest in large:
        while left[longest]:
            fits = (n for n in large if n <= capacity - longest and left[n] > (n == longest))
            partner = next(fits, None)
            number = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            place(longest, number, sequences, 0)
            if partner is not None:
                place(partner, number, sequences, longest)
            gaps[capacity - longest - (partner or 0)].append((sequences, number))
            sequences += number
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                number = -(-left[length] // (capacity // length))
                gap, first = capacity, sequences
                sequences += number
            else:
                first, number = gaps[gap].pop()
            filled = min(number, left[length])
            place(length, filled, first, capacity - gap)
            gaps[gap - length].append((first, filled))
            if number > filled:
                gaps[gap].append((first + filled, number - filled))
    return np.array(sorted(rows), np.int64).reshape(-1, 4), sequences


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A null text counts as empty and takes one token, its end id. Repeated rows
    are packed once each; an empty table gives no rows. Returns for each piece
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    by_part = pieces.groupBy("part", "length").count()
    # The driver gets one number for each length, at most ``capacity`` of them.
    placed, _ = plan({r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    keys = (placed[:, 0] << 44) + placed[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = placed[np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank.to_numpy() - row[:, 1], "offset": row[:, 3]})

    ranked = pieces.join(before, ["part", "length"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
