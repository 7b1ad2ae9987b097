"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

A document is the set of its five-word shingles. Two documents are linked when
the sets share at least three quarters of their union. MinHash signatures put
likely partners into common buckets (bands of equal minima), and only the low
two bits of every minimum are kept: pairs from the buckets are first judged by
counting equal bit pairs, corrected for the quarter that agrees by chance, and
what remains is compared exactly.

Groups of copies may be huge, so pairs within a group are never all listed.
Equal sets count as one from the start. Each document is first compared with
one other, the most central member of most of its buckets, which joins most of
a group of near copies at one comparison a document. In buckets that still
hold several groups, members are compared with the most central one, and only
those then still apart are compared with each other, if they share one of
their rarest shingles, as sets so alike must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomill.llm.batches import kept as kept_by_worker, stored, text_slices
from pomill.operators.components import component_roots

SHINGLE_WORDS = 5
#: At a similarity of 0.75, two documents miss each other in all bands once in 50,000 times.
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
#: Estimates further than this below the wanted similarity (over four standard deviations) end a comparison.
MARGIN = 0.17

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20_240_501)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < 250_000:
            self[word] = found
        return found


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _PRIME
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; its whole word sequence if shorter than one."""
    # bytes.lower and bytes.split know ASCII letters and the ASCII white space only, which is what is wanted.
    words = (text or "").encode("utf-8", "replace").lower().split()
    known = kept_by_worker(("word hashes",), WordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(SHINGLE_WORDS, len(hashes))
    rolled = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = rolled * _PRIME + hashes[k : k + len(rolled)]
    return np.unique(_mixed(rolled))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return reduce(np.minimum, ((short[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=1) for i in range(0, len(short), 2048)))


def packed_bits(smallest: np.ndarray) -> np.ndarray:
    """The low two bits of each minimum, 32 of them in a 64-bit number."""
    pairs = np.zeros(-(-HASHES // 32) * 32, np.uint64)
    # A linear hash's lowest bits follow its input's, so bits of a mixed value are kept.
    pairs[:HASHES] = _mixed(smallest.astype(np.uint64) + np.uint64(1)) & np.uint64(3)
    return (pairs.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One bucket number for each band of minima."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in smallest.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _PRIME + row)
    return keys.view(np.int64)


def similarity_estimate(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: the share of equal bit pairs, less what agrees by chance."""
    lowest = F.lit(0x5555555555555555)
    differ = sum((F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(lowest)) for x in (a[i].bitwiseXOR(b[i]) for i in range(-(-HASHES // 32)))), F.lit(0))
    return F.lit(1.0) - differ / F.lit(HASHES * 0.75)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            if len(found):
                smallest = minima(found)
                whole = np.array([found.sum(dtype=np.uint64), _mixed(found).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((len(found), whole, band_keys(smallest), packed_bits(smallest)))
            else:
                rows.append((0, None, None, None))
        n, *arrays = zip(*rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in arrays)], ["doc_id", "n_shingles", "whole", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())], ["id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full sets share ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def rare_meetings(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows ``(id, root, n, bits)`` of different roots that share one of their rarest shingles.

    Sets that share enough of their union also share a shingle among the first
    few of each, in any order common to all sets (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). With rare shingles
    first, texts that have only a widespread passage in common never meet, nor
    do copies with too many edits of their own. A pair may come several times;
    the columns of its larger set end in 2.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, found in zip(batch.column("id"), batch.column("shingles")):
                found = np.frombuffer(found.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(doc, len(found)), pa.array(found)], ["id", "shingle"])

    listed = stored(sets.join(apart.select("id"), "id", "left_semi").mapInArrow(single, "id bigint, shingle bigint"), "single-shingles")
    repeated = listed.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # Shingles of one text only come first in its order and meet nobody, so they are counted and not listed.
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    placed = listed.join(repeated, "shingle").join(apart.select("id", "root", "n"), "id").withColumn("place", place)
    first = stored(placed.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).select("shingle", "id", "root", "place"), "rare-shingles")

    # The largest group around a shingle is met by the others only, not by itself.
    sizes = first.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    rows = first.join(largest, "shingle").withColumn("in_largest", F.col("root") == F.col("largest")).join(apart.drop("root"), "id")
    met = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    columns = ["id", "root", "n", "place", "bits"]
    larger = rows.select("shingle", F.explode(met).alias("in_largest"), *(F.col(c).alias(f"{c}2") for c in columns))
    # What can still be common from this shingle on, against what must be.
    enough = (F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2")) + 1) * (100 + percent) >= (F.col("n") + F.col("n2")) * percent
    smaller = rows.where((F.col("n") - F.col("place") + 1) * (100 + percent) >= F.col("n") * 2 * percent).select("shingle", "in_largest", *columns)
    return smaller.join(larger, ["shingle", "in_largest"]).where((F.col("n") <= F.col("n2")) & (F.col("root") != F.col("root2")) & enough)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents linked directly or through others share the smallest of their
    ids as ``component_id``, and the document with that id is kept. Null texts
    and texts without words have no shingles and no links. Repeated rows are
    copies of each other; each gets its row. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, whole array<bigint>, bands array<bigint>, bits array<bigint>"), "signatures")
    some = signed.where("n_shingles > 0")
    alike = ["n_shingles", "whole"]
    classes = some.groupBy(*alike).agg(F.min("doc_id").alias("first"))
    first = stored(some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "signatures-of-sets")

    # Buckets with several members. ``met`` counts whom a member meets in all its buckets: most for the text that others were edited from.
    buckets = first.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(buckets.join(shared, "bucket").select("bucket", "id", F.sum("members").over(Window.partitionBy("id")).alias("met")), "buckets")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "id bigint, shingles binary"), "shingles")
    brief = first.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits")
    possible = (
        (F.lit(100) * F.least("n", "n2") >= F.lit(percent) * F.greatest("n", "n2")) & (similarity_estimate(F.col("bits"), F.col("bits2")) >= percent / 100 - MARGIN)
    )

    def likely(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that their signatures leave possible, confirmed."""
        judged = pairs.join(brief.toDF("a", "n", "bits"), "a").join(brief.toDF("b", "n2", "bits2"), "b").where(possible)
        return confirmed(judged.select("a", "b"), sets, percent)

    def groups_and_mixed_buckets(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Groups by the links so far, and members of buckets that hold several groups, with the most central one."""
        groups = stored(component_roots(links, "a", "b"), "groups")
        rooted = members.join(groups.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        lead = rooted.groupBy("bucket").agg(central("root").alias("lead"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return groups.toDF("a", "b"), stored(rooted.drop("met").join(lead.select("bucket", "lead"), "bucket"), "mixed-buckets")

    def central(*columns: str) -> Column:
        """The member of a bucket that meets most others, the smallest id of several."""
        return F.max_by(F.struct("id", "met", *columns), F.struct("met", -F.col("id")))

    leads = members.groupBy("bucket").agg(central().alias("lead"))
    meetings = members.join(leads, "bucket").where("id != lead.id").groupBy("id", "lead").count()
    closest = meetings.groupBy(F.col("id").alias("b")).agg(F.max_by("lead.id", F.struct("count", "lead.met", -F.col("lead.id"))).alias("a"))
    groups, mixed = groups_and_mixed_buckets(likely(closest.select("a", "b")))
    with_lead = mixed.where("root != lead.root").select(F.col("lead.id").alias("a"), F.col("id").alias("b")).distinct()
    groups, mixed = groups_and_mixed_buckets(likely(with_lead).union(groups))

    apart = mixed.select("id", "root").distinct().join(brief, "id")
    crossing = rare_meetings(apart, sets, percent).where(possible).select(F.col("id").alias("a"), F.col("id2").alias("b"))
    more = confirmed(crossing.distinct(), sets, percent)

    roots = component_roots(more.union(groups), "a", "b")
    members_of = signed.select("doc_id", *alike).join(classes, alike, "left").join(roots.toDF("first", "root"), "first", "left")
    component = F.coalesce("root", "first", "doc_id")
    return members_of.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
