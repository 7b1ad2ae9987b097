"""Spelling variants: words that differ by one letter, led to the most frequent form.

Words are counted over all documents, and each becomes a vector of how often it
has each letter. Changing, adding or dropping one letter moves that vector by at
most two, so words that are near lie close together, and k-d trees find them:
the vectors of one length are halved again and again at the letter that tells
them apart best, and a word looks only into boxes within reach. It does so in
its own length (a changed letter) and the next (an added one). The order of the
letters is then compared.

The uppermost cuts come from a bounded sample of words and part the work into
cells for Spark to spread. A word lies in one cell, and is also sent to the few
others that its reach touches. However many words there are, a task holds one
cell.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import stored, text_slices

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A variant's proper form is at least this many times as frequent.
TIMES = 5
#: Words that decide where cells are cut, and about how many words a cell holds.
SAMPLE, CELL = 50_000, 20_000
#: Points that a k-d tree compares one by one, and comparisons made at once.
LEAF, AT_ONCE = 24, 200_000
_DIMENSIONS = 32

# Letters in UTF-8: A-Z, a-z and U+00C0 to U+00FF, which are C3 and one more byte.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


# ---------------------------------------------------------------- counting


def _less_a_letter(word: bytes, place: int) -> bytes:
    letters = word.decode()
    place %= len(letters)
    return (letters[:place] + letters[place + 1 :]).encode()


def word_counts(docs: DataFrame, misspelt: int | None = None) -> DataFrame:
    """``word, n``: every run of letters in all texts, A-Z in lower case, with how often it comes.

    With ``misspelt``, one in so many different words of a document loses a
    letter, chosen by a checksum of ``doc_id`` and the word. Null texts have no
    words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not text.is_valid:
                    continue
                words = Counter(_RUN.findall(text.as_buffer().to_pybytes().lower()))  # of bytes, lower() changes A-Z only
                if misspelt:
                    before = zlib.crc32(f"{doc}:".encode())
                    for word in [w for w in words if not zlib.crc32(w, before) % misspelt]:
                        found[_less_a_letter(word, zlib.crc32(word, before))] += words.pop(word)
                found.update(words)
            if len(found) > 300_000:
                yield counted()
                found.clear()
        yield counted()

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- vectors and trees


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _vectors(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter; rarer letters share a count, which brings words no further apart."""
    n, length = letters.shape
    counts = np.zeros((n, _DIMENSIONS), np.int16 if length < 30_000 else np.int64)
    plain = (letters >= 97) & (letters <= 122)
    place = np.where(plain, letters - 97, 26 + letters % 6)
    for column in place.T:
        counts[np.arange(n), column] += 1
    return counts


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter that tells points apart best and a count that halves them; None for equal points."""
    spread = points.var(axis=0, dtype=np.float64)
    letter = int(spread.argmax())
    if not spread[letter]:
        return None
    values = points[:, letter]
    return letter, int(min(np.median(values), values.max() - 1))


def within_reach(points: np.ndarray, asked: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indices of ``asked`` and ``points`` whose vectors are at most ``reach`` apart, by a k-d tree over the points."""
    todo = [(np.arange(len(points)), np.arange(len(asked)))]
    while todo:
        inside, near = todo.pop()
        low, high = points[inside].min(axis=0), points[inside].max(axis=0)
        vectors = asked[near]
        to_box = np.maximum(np.maximum(low - vectors, vectors - high), 0).sum(axis=1)
        near = near[to_box <= reach]
        if not len(near):
            continue
        cut = _cut(points[inside]) if len(inside) > LEAF else None
        if cut:
            below = points[inside, cut[0]] <= cut[1]
            todo += [(inside[below], near), (inside[~below], near)]
            continue
        step = max(1, AT_ONCE // len(inside))
        for start in range(0, len(near), step):
            some = near[start : start + step]
            a, b = np.nonzero(np.abs(asked[some][:, None] - points[inside][None]).sum(axis=2) <= reach)
            yield some[a], inside[b]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the letters of each row of ``b`` are those of ``a`` with exactly one changed or, if longer, one added."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    length = a.shape[1]
    from_start = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= length


# ---------------------------------------------------------------- cells

Cells = tuple | int


def _cells(points: np.ndarray, most: float, number: Iterator[int]) -> Cells:
    """Cuts that leave at most ``most`` points in a cell, as ``(letter, count, cells below, cells above)`` or a cell's number."""
    cut = _cut(points) if len(points) > most else None
    if cut is None:
        return next(number)
    below = points[:, cut[0]] <= cut[1]
    return (*cut, _cells(points[below], most, number), _cells(points[~below], most, number))


def _placed(cells: Cells, vectors: np.ndarray, reach: int, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the rows that lie within ``reach`` of it."""
    if not len(rows):
        return
    if isinstance(cells, int):
        yield cells, rows
        return
    letter, count, below, above = cells
    values = vectors[rows, letter]
    yield from _placed(below, vectors, reach, rows[values <= count + reach])
    yield from _placed(above, vectors, reach, rows[values > count - reach])


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the ``words`` (``word, n``) that are one letter apart, from both sides."""
    sample = [r[0] for r in words.orderBy(F.xxhash64("word")).limit(SAMPLE).select("word").collect()]
    most = CELL * len(sample) / max(words.count(), 1)
    cuts = {length: _cells(_vectors(_letters([sample[i] for i in rows])), most, iter(range(len(rows) + 1))) for length, rows in _by_length(sample)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            for length, rows in _by_length(texts):
                vectors = _vectors(_letters([texts[i] for i in rows]))
                every = np.arange(len(rows))
                home = np.zeros(len(rows), np.int64)
                for cell, some in _placed(cuts.get(length, 0), vectors, 0, every):
                    home[some] = cell
                for of, reach in ((length, 2), (length + 1, 1)):
                    for cell, some in _placed(cuts.get(of, 0), vectors, reach, every):
                        lives = (home[some] == cell) & (of == length)
                        part = batch.take(pa.array(rows[some]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(of, pa.int32()), len(some)), pa.repeat(pa.scalar(cell, pa.int32()), len(some)), pa.array(lives), *part.columns],
                            ["length", "cell", "lives", "word", "n"],
                        )

    def search(cell: pa.Table) -> pa.Table:
        texts, n = cell.column("word").to_pylist(), cell.column("n").to_numpy()
        lives, length = cell.column("lives").to_numpy(), cell.column("length")[0].as_py()
        found = []
        home = np.flatnonzero(lives)
        if len(home):
            letters = _letters([texts[i] for i in home])
            points = _vectors(letters)
            for size, rows in _by_length(texts):
                theirs = _letters([texts[i] for i in rows])
                for a, b in within_reach(points, _vectors(theirs), 2 if size == length else 1):
                    right = one_edit(theirs[a], letters[b])
                    a, b = rows[a[right]], home[b[right]]
                    found += [(a, b)] if size == length else [(a, b), (b, a)]
        a, b = (np.concatenate([pair[k] for pair in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
        word = cell.column("word")
        return pa.table({"word": word.take(pa.array(a)), "near": word.take(pa.array(b)), "near_n": n[b]})

    dealt = words.mapInArrow(deal, "length int, cell int, lives boolean, word string, n bigint")
    return dealt.groupBy("length", "cell").applyInArrow(search, "word string, near string, near_n bigint")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least six letters that comes at least five times.

    ``form`` is the most frequent word one letter apart, the first in binary
    order of several, if it is at least five times as frequent; else null.
    ``root`` is where the way from form to form ends. ``counts`` has ``word,
    n`` with each word once. An empty table gives no rows.
    """
    words = stored(counts.where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)).select("word", "n"), "frequent-words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    joined = words.join(best, "word", "left").withColumn("form_n", F.when(form_n >= F.col("n") * TIMES, form_n))
    formed = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form")), "word-forms"
    )
    # Each round doubles the steps that a word's way has taken; counts grow fivefold with every step, so ways are short.
    ways = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        ways = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return formed.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
