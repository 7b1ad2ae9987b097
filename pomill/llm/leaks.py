"""Benchmark items that leaked into documents, edited copies included.

Items are looked for by latent semantic retrieval. A randomised singular value
decomposition of all passages, weighted by TF-IDF, finds the directions that
matter, each made equally important, and every passage is compared with the
items by cosine there. What is near an item is then compared word by word: it
is a leak if the longest common subsequence covers most of the item, or less of
it if the item's answer, its last sentence, is there as well, or less still if
the meaning is the same, as in a copy with its parts reworded or exchanged.

Cosines can miss a copy amid other words. So places that hold many of an item's
words close together, some of its rarest among them, are compared as well. No
copy is lost by that, however common its words and however large the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import stored, text_slices

#: Directions kept of the decomposition, and how many more are sketched.
DIMENSIONS, SPARE_DIMENSIONS = 128, 32
#: The words of a benchmark share so many columns, so that the decomposition has a size limit.
COLUMNS = 2**15
#: Benchmark words in a row of the decomposition.
PASSAGE = 64
#: Cosine from which a passage is near an item in meaning.
NEAR = 0.6
#: Common subsequence over item length that is a leak by itself, with the answer, and with the answer and the same meaning.
COPIED, PARAPHRASED, REWORDED = 0.8, 0.6, 0.4
#: Share of an answer's words that must be there.
ANSWERED = 0.8
#: Items with fewer words must lie closer together, as a few common words soon follow each other by chance.
SHORT = 12
#: Every task holds the items; more words than these are searched for in several parts.
PART_WORDS = 5_000_000
#: Pairs of a text's word and an item that are held at once.
MOST_HITS = 2_000_000

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    r"""What ``\w+`` finds in the lower-case text; blanking out the few other characters is faster."""
    text = (text or "").lower()
    marks = [c for c in set(text) if not (c.isalnum() or c in "_ ")]
    if len(marks) > 64:
        return _WORD.findall(text)
    for mark in marks:
        text = text.replace(mark, " ")
    return text.split()


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a whole row of the table at a time in the bits of a number."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


@dataclass
class Benchmark:
    """Items as word numbers."""

    vocabulary: dict[str, int]
    item_ids: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]

    @classmethod
    def of(cls, rows: Iterable[tuple[int, str | None]]) -> Benchmark:
        split = [(i, words(text), words(re.split(r"[.!?]\s+", text.strip())[-1])) for i, text in rows if words(text)]
        vocabulary = {w: k for k, w in enumerate(sorted({w for _, item, _ in split for w in item}))}
        numbers = lambda ws: np.array([vocabulary[w] for w in ws], np.int32)
        return cls(vocabulary, [i for i, _, _ in split], [numbers(w) for _, w, _ in split], [np.unique(numbers(a)) for _, _, a in split])


def parts(rows: Iterable[tuple[int, str | None]]) -> Iterator[Benchmark]:
    """The items in parts of about ``PART_WORDS`` words, at least one part."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(words(row[1]))
        if size >= PART_WORDS:
            yield Benchmark.of(part)
            part, size = [], 0
    if part or not size:
        yield Benchmark.of(part)


def spare_words(length: int) -> int:
    """How many words may be added to a copy of an item of ``length`` words."""
    return length // 8 + (6 if length >= SHORT else 1)


class Index:
    """Finds the places of texts that may hold an item.

    A leak lacks at most ``length - least`` of an item's words. So of its
    ``length - least + n`` rarest words it has ``n``, and only these are looked up.
    """

    def __init__(self, items: list[np.ndarray], documents: np.ndarray):
        lengths = np.array([len(x) for x in items], np.int64)
        least = np.ceil(lengths * PARAPHRASED - 1e-9).astype(np.int64)
        self.hits = -(-least // 4)  # more would be looked up with commoner words, fewer would leave more places to compare
        self.spare = np.array([spare_words(n) for n in lengths], np.int64)
        self.reach = lengths + self.spare
        rarest = [np.unique(x[np.argsort(documents[x], kind="stable")[:n]]) for x, n in zip(items, lengths - least + self.hits)]
        words = np.concatenate([*rarest, np.empty(0, np.int32)])
        owners = np.repeat(np.arange(len(items)), [len(x) for x in rarest]).astype(np.min_scalar_type(len(items)))
        self.owners = owners[np.argsort(words, kind="stable")]
        self.counts = np.bincount(words, minlength=len(documents))
        self.first = np.cumsum(self.counts) - self.counts

    def places(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, first word)`` of places to compare, for texts that follow each other in ``numbers``.

        A leak begins in the ``reach`` words from the first one on. Places may repeat.
        """
        total = np.cumsum(self.counts[numbers])
        at = 0
        while at < len(numbers):
            after = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + MOST_HITS, "right")))
            yield from self._places(numbers[at : after + int(self.reach.max())], at, ends)
            at = after

    def _places(self, numbers: np.ndarray, offset: int, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        known = np.flatnonzero(self.counts[numbers])
        counts = self.counts[numbers[known]]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item = self.owners[np.repeat(self.first[numbers[known]], counts) + within]
        order = np.argsort(item, kind="stable")
        item, at = item[order], np.repeat(known + offset, counts)[order]
        last = np.arange(len(item)) + self.hits[item] - 1
        rows = np.flatnonzero(last < len(item))
        rows = rows[(item[last[rows]] == item[rows]) & (at[last[rows]] - at[rows] < self.reach[item[rows]])]
        item, at, last = item[rows].astype(np.int64), at[rows], at[last[rows]]
        text = np.searchsorted(ends, at, "right")
        same = last < ends[text] if len(text) else np.empty(0, bool)
        item, at, last, text = item[same], at[same], last[same], text[same]
        reach = self.reach[item]
        for places in np.unique(np.stack([np.tile(text, 2), np.tile(item, 2), np.append((last - reach + 1) // reach, at // reach)], axis=1), axis=0).tolist():
            yield places[0], places[1], places[2] * int(self.reach[places[1]])


def best_window(item: np.ndarray, text: np.ndarray, reach: int, spare: int, least: float) -> tuple[int, np.ndarray]:
    """Longest common subsequence of the item with any ``reach + spare`` words, and these words, if it can cover ``least`` of the item."""
    if common_subsequence(item, text) < least * len(item) - 1e-9:
        return 0, text[:0]
    windows = [text[k : k + reach + spare] for k in range(0, min(reach, len(text)), spare)]
    return max(((common_subsequence(item, w), w) for w in windows), key=lambda x: x[0])


def passages(texts: Iterable[np.ndarray], size: int, columns: int) -> Iterator[np.ndarray]:
    """Columns of the benchmark's words in each passage; words from number ``size`` on are not in it."""
    for numbers in texts:
        known = numbers[numbers < size] % columns
        yield from (known[k : k + PASSAGE] for k in range(0, len(known), PASSAGE))


def gram_product(rows: Iterable[np.ndarray], idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``A' A basis`` for the matrix A with a TF-IDF row of length one for each passage."""
    product = np.zeros_like(basis)
    rows = iter(rows)
    while group := list(islice(rows, 64)):
        numbers = np.concatenate(group)
        present = np.bincount(numbers, minlength=len(basis)) > 0
        found, column = np.flatnonzero(present), (np.cumsum(present) - 1)[numbers]
        row = np.repeat(np.arange(len(group)), [len(x) for x in group])
        part = np.bincount(row * len(found) + column, minlength=len(group) * len(found)).reshape(len(group), len(found)).astype(np.float32) * idf[found]
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
        product[found] += part.T @ (part @ basis[found])
    return product


def sketch_basis(columns: int) -> np.ndarray:
    """Random orthogonal directions to begin the decomposition with."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(columns, min(columns, DIMENSIONS + SPARE_DIMENSIONS))))[0].astype(np.float32)


def directions(product: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of A from ``A' A basis``, divided by their singular values.

    Without the division, the few directions that tell languages and common
    words apart would outweigh all others.
    """
    shift = 1e-6 * np.linalg.norm(product) + 1e-9  # keeps the small matrix positive definite
    product = product.astype(float) + shift * basis
    small = basis.T @ product
    root = np.linalg.cholesky((small + small.T) / 2)
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)
    weights = values[:DIMENSIONS] ** 2
    scaled = vectors[:, :DIMENSIONS] / np.sqrt(weights / np.median(weights) + 1)  # of the same order for any number of passages
    return scaled.astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


class Latent:
    """Finds passages near an item in meaning; ``space`` has a row for each column of words."""

    #: Steps of so many words begin a passage; so many steps, and items, are looked at together.
    STEP, STEPS, ITEMS = 4, 2**9, 2**10

    def __init__(self, items: list[np.ndarray], size: int, space: np.ndarray):
        self.size = size
        self.space = np.vstack([space / max(np.abs(space).max(initial=0), 1e-30), np.zeros((1, space.shape[1]))]).astype(np.float32)
        # Passages are about as long as the items they are compared with.
        grades = np.array([round(np.log(len(x) / SHORT) / np.log(1.5)) if len(x) >= SHORT else -1 for x in items], int)
        self.groups = []
        for grade in np.unique(grades[grades >= 0]):
            members = np.flatnonzero(grades == grade)
            for k in range(0, len(members), self.ITEMS):
                group = members[k : k + self.ITEMS]
                self.groups.append((round(SHORT * 1.5**grade / self.STEP), group, unit(np.array([self.vectors(items[i]).sum(axis=0) for i in group])).T))
        self.longest = max((length for length, _, _ in self.groups), default=0)

    def rows(self, numbers: np.ndarray) -> np.ndarray:
        """Row of ``space`` for each word; the last one, all zero, is for words outside the benchmark."""
        last = len(self.space) - 1
        return np.where(numbers < self.size, numbers % max(last, 1), last)

    def vectors(self, numbers: np.ndarray) -> np.ndarray:
        return self.space[self.rows(numbers)]

    def cosine(self, item: np.ndarray, text: np.ndarray) -> float:
        """Cosine of the item and the nearest passage of its length in the text."""
        sums, length = np.cumsum(np.vstack([self.space[-1:], self.vectors(text)]), axis=0), min(len(item), len(text))
        return float((unit(sums[length:] - sums[: len(sums) - length]) @ unit(self.vectors(item).sum(axis=0))).max())

    def places(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, middle word)`` of passages near an item and nearer than those beside them.

        The texts follow each other in ``numbers``.
        """
        block = max(self.STEPS, 4 * self.longest)
        for at in range(0, len(numbers) if self.groups else 0, block * self.STEP):
            rows = self.rows(numbers[at : at + (block + self.longest) * self.STEP])
            begun = min(block, -(-len(rows) // self.STEP))
            rows = np.append(rows, np.full((begun + self.longest) * self.STEP - len(rows), len(self.space) - 1))
            steps = sum(self.space.take(rows[k :: self.STEP], axis=0, mode="clip") for k in range(self.STEP))
            for length, members, targets in self.groups:
                starts = np.arange(0, begun, max(1, length // 3))
                near = np.zeros((len(starts), steps.shape[1]), np.float32)
                for k in range(length):
                    near += steps[k : k + begun : max(1, length // 3)]
                cosines = near @ targets / np.sqrt(np.einsum("ij,ij->i", near, near) + 1e-12)[:, None]
                passage, item = np.divmod(np.flatnonzero(cosines >= NEAR), len(members))
                found = cosines[passage, item]
                best = (found >= cosines[np.maximum(passage - 1, 0), item]) & (found >= cosines[np.minimum(passage + 1, len(starts) - 1), item])
                middle = np.minimum(at + (starts[passage[best]] + length // 2) * self.STEP, len(numbers) - 1)
                yield from zip(np.searchsorted(ends, middle, "right").tolist(), members[item[best]].tolist(), middle.tolist())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, overlap, answered`` for every item found in a document.

    ``overlap`` is the share of the item's words found in order, ``answered``
    whether its last sentence is there, ``similarity`` the latent cosine of the
    item and the nearest passage there. Null and empty texts match nothing,
    repeated documents and items are reported once each, and an empty table
    gives no rows.
    """
    rows = (tuple(r) for r in benchmark.select("item_id", "text").toLocalIterator())
    return reduce(DataFrame.union, (leaks_of(docs, part) for part in parts(rows))).dropDuplicates(["doc_id", "item_id"])


def leaks_of(docs: DataFrame, items: Benchmark) -> DataFrame:
    """What :func:`benchmark_leaks` returns for one part of a benchmark, repeated documents included."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)
    size = len(items.vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.vocabulary
        for batch in text_slices(batches):
            found = [np.fromiter(map(known.get, words(t), repeat(size)), np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "words"])

    numbered = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, "doc_id bigint, words binary"), "numbered-words")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for doc, raw in zip(batch.column("doc_id"), batch.column("words")):
                yield doc.as_py(), np.frombuffer(raw.as_buffer(), np.int32)

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for _, numbers in texts(batches):
            counts[np.unique(numbers)] += 1
            counts[-1] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "documents"])

    counts = np.zeros(size + 2, np.int64)
    for row in numbered.mapInArrow(document_counts, "word bigint, documents bigint").groupBy("word").agg(F.sum("documents").alias("n")).collect():
        counts[row["word"]] = row["n"]
    columns = min(size, COLUMNS)
    holding = np.minimum(np.bincount(np.arange(size) % max(columns, 1), counts[:size], minlength=columns), counts[-1])
    idf = np.log((counts[-1] + 2) / (holding + 1)).astype(np.float32)
    space = np.zeros((0, 1), np.float32)
    if size:
        basis = sketch_basis(columns)
        current = spark.sparkContext.broadcast(basis)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = gram_product(passages((numbers for _, numbers in texts(batches)), size, columns), idf, current.value)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        # One matrix of limited size for each task, added up in a tree of tasks.
        sums = numbered.mapInArrow(partial, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"], np.float32)).treeReduce(np.add)
        space = directions(sums.reshape(basis.shape) + gram_product(passages(items.items, size, columns), idf, basis), basis) * idf[:, None]
    finders = spark.sparkContext.broadcast((Latent(items.items, size, space), Index(items.items, counts[: size + 1])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, index = finders.value
        known = shared.value
        for batch in text_slices(batches, "words") if known.items else ():
            ids, split = zip(*texts([batch]))
            ends = np.cumsum([len(x) for x in split])
            found: dict[tuple[int, int], tuple[float, bool, float]] = {}
            numbers = np.concatenate(split)
            copies = ((text, item, first, PARAPHRASED) for text, item, first in index.places(numbers, ends))
            near = ((text, item, middle - int(index.reach[item] + index.spare[item] // 2), REWORDED) for text, item, middle in latent.places(numbers, ends))
            for text, item, first, least in chain(copies, near):
                key, wanted = (ids[text], known.item_ids[item]), known.items[item]
                if found.get(key, (0.0,))[0] == 1:
                    continue
                reach, spare = int(index.reach[item]), int(index.spare[item])
                first -= int(ends[text]) - len(split[text])
                place = split[text][max(0, first) : max(0, first + 2 * reach + spare)]
                # All copies are among the first places; what is only near must hold the answer, which is quicker to tell.
                if least < PARAPHRASED and len(set(place.tolist()).intersection(known.answers[item].tolist())) < ANSWERED * len(known.answers[item]) - 1e-9:
                    continue
                common, place = best_window(wanted, place, reach, spare, least)
                overlap = common / len(wanted)
                if overlap >= least and overlap > found.get(key, (0.0,))[0]:
                    answered = bool(np.isin(known.answers[item], place).mean() >= ANSWERED)
                    similarity = latent.cosine(wanted, place) if answered or overlap >= COPIED else 0.0
                    if overlap >= COPIED or answered and (overlap >= PARAPHRASED or similarity >= NEAR):
                        found[key] = overlap, answered, similarity
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()), pa.array([v[2] for v in found.values()], pa.float64()),
                pa.array([v[0] for v in found.values()], pa.float64()), pa.array([v[1] for v in found.values()], pa.bool_()),
            ], ["doc_id", "item_id", "similarity", "overlap", "answered"])

    return numbered.mapInArrow(search, "doc_id bigint, item_id bigint, similarity double, overlap double, answered boolean")
