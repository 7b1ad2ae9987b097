"""Secrets in texts: known shapes, and strings near sensitive words that do not compress.

Assignments to names such as ``password``, access keys and long hexadecimal
strings are found by their shape. Anything else in a sensitive context is
judged by novelty: a candidate's marginal compressed size, the bytes it adds
when the text before it is compressed with a dictionary of the identifiers
that are common in such contexts. Ordinary names and placeholders cost next to
nothing there, while random strings cost nearly their whole entropy. The body
of a private key block is a secret whatever it costs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARACTERS = 12

#: Lower-case words, one of which every assignment or sensitive context holds.
SENSITIVE = ("password", "passwd", "secret", "token", "api", "credential", "bearer", "private", "auth")
_WORD = re.compile(r"(?=(password|passwd|secret|token|api.?key|credential|bearer|private.?key|auth))", re.IGNORECASE | re.ASCII)
#: A sensitive context is a sensitive word and so many characters after it, on whatever line.
FOLLOWING_CHARACTERS = 80
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_NAME = re.compile(r"[A-Za-z]{3,}(?:[_.-][A-Za-z]+)*")
_KEY_MARK = re.compile(r"-----(BEGIN|END) (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
_KEY_LINE = re.compile(r"(?:\\[nr])*([A-Za-z0-9+/=]{16,})")
#: Lines of a key without an end mark; line ends may be written as in a string literal.
_OPEN_KEY = re.compile(r"(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})+(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]+\s*\Z)?")

#: Most common names that make the dictionary; more would not fit zstandard's window for short texts.
DICTIONARY_NAMES = 2000
CONTEXT_CHARACTERS = 256
#: Marginal bytes for each character from which a candidate counts as random.
LEAST_NOVELTY = 0.55

KINDS = ("assign", "access", "hex", "novel")


def _may_hold(text: str) -> bool:
    lower = text.lower()
    return any(word in lower for word in SENSITIVE)


def known_spans(text: str, sensitive: bool) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of secrets with a known shape, matches of each kind not overlapping."""
    assigned = ASSIGN.finditer(text) if sensitive else ()
    spans = [(m.start(), 0, m.end()) for m in assigned if m.end(2) - m.start(2) >= ASSIGNED_CHARACTERS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that overlap or touch as one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def contexts(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of the sensitive contexts, those that overlap as one."""
    return joined((m.start(), m.end(1) + FOLLOWING_CHARACTERS) for m in _WORD.finditer(text))


def key_bodies(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of what private key blocks hold.

    A block between two marks is a key as a whole if lines of a key are at
    least half of it. In other blocks, and in those without an end mark, the
    key ends with the last line that looks like one; prose is left alone.
    """
    found = []
    marks = list(_KEY_MARK.finditer(text)) if "PRIVATE KEY" in text else []
    for mark, after in zip(marks, [*marks[1:], None]):
        if mark[1] == "BEGIN":
            limit = after.start() if after else len(text)
            lines = [m.span(1) for m in _KEY_LINE.finditer(text, mark.end(), limit) if not m[1][1:].isalpha() or not m[1][1:].islower()]
            body = _OPEN_KEY.match(text, mark.end(), limit)
            if lines and after and after[1] == "END" and 2 * sum(b - a for a, b in lines) >= len("".join(text[mark.end() : limit].split())):
                end = limit
            elif lines and body and lines[0][0] < body.end():
                end = body.end()
            else:
                continue
            key = text[lines[0][0] : end].rstrip()
            while key.endswith(("\\n", "\\r")):
                key = key[:-2].rstrip()
            found.append((lines[0][0], lines[0][0] + len(key)))
    return found


class Novelty:
    """Marginal compressed size against a dictionary of names."""

    def __init__(self, names: list[str]):
        data = "\n".join(reversed(names)).encode()  # the nearest part of a dictionary is the cheapest to refer to
        primed = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(data) >= 8 else None
        self.zstd = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)

    def of(self, before: str, candidate: str) -> float:
        """Bytes that ``candidate`` adds to what stands before it, for each of its characters."""
        size = lambda text: len(self.zstd.compress(text.encode("utf-8", "replace")))
        return (size(before + candidate) - size(before)) / len(candidate)

    def spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Private keys, and random-looking strings with letters and digits in sensitive contexts, these apart from ``known`` spans."""
        found = [(a, 3, b) for a, b in key_bodies(text)]
        taken = joined((a, b) for a, _, b in known + found)
        ends = [b for _, b in taken]
        last = 0
        for start, end in contexts(text):
            for m in _CANDIDATE.finditer(text, start):
                if m.start() >= end:
                    break
                a, b = m.span()
                mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                after = bisect_right(ends, a)
                free = a >= last and (after >= len(taken) or taken[after][0] >= b)
                if mixed and free and self.of(text[max(0, a - CONTEXT_CHARACTERS) : a], m[0]) >= LEAST_NOVELTY:
                    found.append((a, 3, b))
                    last = b
        return found


def common_names(texts: DataFrame) -> list[str]:
    """The names that stand in the most texts' sensitive contexts, most common first."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [n for t in batch.column("text").to_pylist() if t and _may_hold(t) for n in {n for a, b in contexts(t) for n in _NAME.findall(t, a, b)}]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["name"])

    counted = texts.select("text").mapInArrow(names, "name string").groupBy("name").count().where("count > 1")
    return [r["name"] for r in counted.orderBy(F.desc("count"), "name").limit(DICTIONARY_NAMES).collect()]


def all_spans(text: str | None, novelty: Novelty) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything found in a text, in text order."""
    sensitive = bool(text) and _may_hold(text)
    spans = known_spans(text or "", sensitive)
    return sorted(spans + novelty.spans(text, spans)) if sensitive else spans


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document, spans being ``(kind, start, end)`` in text order.

    Offsets count code points, ends are exclusive. Null and empty texts have no
    spans, repeated rows are scanned once each, an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    names = common_names(texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in text_slices(batches):
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(t, novelty)] for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return texts.mapInArrow(scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at or not out:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents with all their columns, every secret in ``text`` replaced by a mark.

    Finds what :func:`find_secrets` finds, in one pass that moves no text, so
    each row is cleaned by its own text, whatever its id. Null texts stay null.
    """
    names = common_names(docs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names)
        for batch in text_slices(batches):
            texts = [t and redact(t, [(a, b) for a, _, b in all_spans(t, novelty)]) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)
