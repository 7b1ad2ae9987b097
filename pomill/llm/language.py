"""Language identification in two steps: the language family, then the language within it.

Texts are described by the share of each hashed three-byte letter sequence in
the whole text. Linear support vector machines tell the families apart, one
against the others; within a family there is one machine for each pair of
languages, and the language that wins most pairs is predicted. Close
relatives are thus told apart by weights made for just those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import text_slices

FEATURES = 4096
UNKNOWN = "und"

#: ISO 639-1 codes by family; any other label is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is",
    "romance": "fr es it pt ca gl ro",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
}

_SPACE = ord(" ")
_LETTERS = np.full(256, _SPACE, np.uint8)  # every byte that is not part of a letter becomes a space
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def profile(text: str) -> np.ndarray | None:
    """The text's features as a vector of length one; None for a text without letters."""
    data = _LETTERS[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    plain = data[(data != _SPACE) & (data < 128)]
    if not len(plain) and not any(c.isalpha() for c in text):
        return None
    wide = data.astype(np.uint32)
    codes = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
    codes = codes[data[1:-1] != _SPACE]
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES)).astype(np.float32)
    return counts / max(np.linalg.norm(counts), 1e-9)


def train_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the offset) of a linear machine with squared hinge loss, both classes weighing the same.

    Accelerated gradient descent over all rows, which always gives the same weights.
    """
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = look = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        short = share * sign * np.maximum(0, 1 - sign * (x @ look[:-1] + look[-1]))
        step = look - 0.25 * (penalty * look - 2 * np.append(x.T @ short, short.sum()))
        look, weights = step + k / (k + 3) * (step - weights), step
    return weights


class LanguageModel:
    """Family and language machines fitted on labelled profiles."""

    def __init__(self, profiles: np.ndarray, labels: np.ndarray):
        self.languages = sorted(set(labels.tolist()))
        self.members = {f: [x for x in self.languages if family(x) == f] for f in sorted({family(x) for x in self.languages})}
        families = np.array([family(x) for x in labels])
        self.family_weights = {f: train_svm(profiles, families == f) for f in self.members} if len(self.members) > 1 else {}
        self.pair_weights = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (labels == a) | (labels == b)
                self.pair_weights[a, b] = train_svm(profiles[rows], labels[rows] == a)

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and a confidence from 0 to 1: how clear the closest of the decisions was."""
        if not self.languages:
            return [UNKNOWN] * len(profiles), np.zeros(len(profiles))
        margin = lambda w: profiles @ w[:-1] + w[-1]
        names = list(self.members)
        scores = np.stack([margin(self.family_weights[f]) for f in names] if self.family_weights else [np.zeros(len(profiles))], axis=1)
        chosen = scores.argmax(axis=1)
        ranked = np.sort(scores, axis=1)
        clear = ranked[:, -1] - ranked[:, -2] if len(names) > 1 else np.full(len(profiles), 4.0)
        out = np.empty(len(profiles), object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(chosen == k)
            members = self.members[name]
            wins = np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                m = margin(self.pair_weights[members[a], members[b]])[rows]
                # The margin's small part settles equal numbers of won pairs.
                wins[:, a] += (m >= 0) + 1e-3 * np.tanh(m)
                wins[:, b] += (m < 0) - 1e-3 * np.tanh(m)
                clear[rows] = np.where((wins[:, a] >= 1) | (wins[:, b] >= 1), np.minimum(clear[rows], 2 * np.abs(m)), clear[rows])
            out[rows] = np.array(members, object)[wins.argmax(axis=1)]
        return out.tolist(), 1 / (1 + np.exp(-2 * clear))

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 for those without letters."""
        profiles = [profile(t) if t else None for t in texts]
        known = [k for k, p in enumerate(profiles) if p is not None]
        languages, scores = [UNKNOWN] * len(profiles), np.zeros(len(profiles))
        if known:
            found, scores[known] = self.predict(np.stack([profiles[k] for k in known]))
            for k, language in zip(known, found):
                languages[k] = language
        return languages, scores


def training_profiles(labelled: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and labels of about ``rows`` documents, equally many of each language, chosen by a hash of their id."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    each = rows / max(len(counts), 1)
    share = F.element_at(F.create_map(*(F.lit(v) for x, n in counts.items() for v in (x, min(1.0, each / n)))), F.col("lang")) if counts else F.lit(0.0)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text", "lang")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [(x.astype(np.float16).tobytes(), lang) for text, lang in zip(*(c.to_pylist() for c in batch.columns)) if (x := profile(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.string())], ["profile", "lang"])

    got = chosen.mapInArrow(describe, "profile binary, lang string").toArrow()
    profiles = np.empty((len(got), FEATURES), np.float32)
    for row, found in zip(profiles, got["profile"]):
        row[:] = np.frombuffer(found.as_buffer(), np.float16)
    return profiles, np.array(got["lang"].to_pylist(), object)


def is_held_out(remainder: int) -> Column:
    """Whether a document is kept from training: by ``crc32`` of its id, modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == remainder, F.lit(False))


def learned(docs: DataFrame, held_out_remainder: int, training_rows: int) -> Broadcast:
    labelled = docs.where(~is_held_out(held_out_remainder) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    return docs.sparkSession.sparkContext.broadcast(LanguageModel(*training_profiles(labelled, training_rows)))


def identify_languages(docs: DataFrame, held_out_remainder: int = 2, training_rows: int = 4000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    Learns from documents with text and ``lang`` unless ``crc32`` of their id,
    modulo 4, is ``held_out_remainder``; ``training_rows`` bounds how many.
    Null texts, texts without a letter, and all texts where nothing could be
    learned get ``und`` with score 0. Repeated rows are predicted once each.
    """
    model = learned(docs, held_out_remainder, training_rows)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, scores = model.value.identify(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), is_held_out(held_out_remainder).alias("held_out"), "text").mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")


def with_known_language(docs: DataFrame, held_out_remainder: int = 2, training_rows: int = 4000) -> DataFrame:
    """The documents whose language is recognised, with all their columns and ``lang`` filled in where it is null.

    Judges as :func:`identify_languages` does, in one pass that moves no text:
    each row by its own text, whatever its id. Rows that get ``und`` go. Where
    nothing could be learned, only rows without a letter go, and ``lang`` stays.
    """
    model = learned(docs, held_out_remainder, training_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            if not model.value.languages:
                yield batch.filter(pa.array([bool(t) and profile(t) is not None for t in texts], pa.bool_()))
                continue
            languages, _ = model.value.identify(texts)
            found = pa.array([None if x == UNKNOWN else x for x in languages], pa.string())
            filled = pc.coalesce(batch.column("lang"), found)
            yield batch.set_column(batch.schema.get_field_index("lang"), "lang", filled).filter(found.is_valid())

    return docs.mapInArrow(keep, docs.schema)
