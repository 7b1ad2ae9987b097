"""Token ids by the ``tokenizers`` library, each distinct word encoded once.

A byte-level tokenizer first splits a text into pieces that never join across
the space before a word, so a text's ids are the ids of its words put in a
row. Encoding a word once and looking it up afterwards gives the same ids for
a fraction of the work. Texts where white space meets white space, and
tokenizers of another kind, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from pomill.llm.batches import kept

_ADJACENT_SPACE = re.compile(r"\s\s")
_WORDS_PER_CALL = 500


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON text. ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    ``max_words`` bounds the words remembered; later new words are encoded
    each time they come, so memory stays bounded and ids stay the same.
    """

    def __init__(self, spec: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        before = parsed.get("pre_tokenizer") or {}
        self.by_word = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True) and not parsed.get("normalizer")
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab()
        self.starts = {first: np.zeros(max(vocabulary.values()) + 1, bool) for first in (" ", "\n")}
        for token, i in vocabulary.items():
            self.starts[" "][i] = token.startswith("Ġ")  # how a byte-level vocabulary spells a space
            self.starts["\n"][i] = token == "Ċ"  # and a line feed
        self.words: dict[str, bytes] = {}
        self.max_words = max_words

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that begin with a space or a line feed, many to a call, and of single marks."""
        found = {w: self._whole(w) for w in words if w[0] not in self.starts}
        for first, starts in self.starts.items():
            same = [w for w in words if w[0] == first]
            groups = [same[i : i + _WORDS_PER_CALL] for i in range(0, len(same), _WORDS_PER_CALL)]
            for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(list(map("".join, groups)), add_special_tokens=False)):
                ids = np.array(encoded.ids, "<u4")
                cuts = np.flatnonzero(starts[ids])
                if len(cuts) != len(group):
                    found.update((w, self._whole(w)) for w in group)
                    continue
                raw, ends = ids.tobytes(), [*(cuts * 4).tolist(), len(ids) * 4]
                found.update(zip(group, [raw[a:b] for a, b in zip(ends, ends[1:])]))
        return found

    def _by_word(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of UTF-8 texts, each with a line feed put before it; the ids of those line feeds are left out."""
        raw = b"".join(texts)
        characters = np.frombuffer(raw, np.uint8)
        starts = (characters == 32) | (characters == 10)
        letters, marks = (characters | 32) - 97 < 26, (characters == 44) | (characters == 46)
        starts[1:-1] |= marks[1:-1] & letters[:-2] & starts[2:]  # a comma or full stop that ends a word is a piece of its own
        cuts = np.append(np.flatnonzero(starts), len(raw))
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, distinct))
        found = self._encode_words([w for w, ids in zip(distinct, known) if ids is None])
        self.words.update(islice(found.items(), max(0, self.max_words - len(self.words))))
        ids = pa.array([found[w] if ids is None else ids for w, ids in zip(distinct, known)], pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64), memoryview(data)
        bounds = ends[np.searchsorted(cuts, np.cumsum([0, *map(len, texts)]))].tolist()
        return (bytes(data[a + 4 : b]) for a, b in zip(bounds, bounds[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = [
            self.by_word and bool(t) and not t[0].isspace() and not t[-1].isspace() and not _ADJACENT_SPACE.search(t) and not any(s in t for s in self.special)
            for t in texts
        ]
        by_word = self._by_word([b"\n" + t.encode() for t, p in zip(texts, plain) if p]) if any(plain) else iter(())
        return [next(by_word) if p else self._whole(t) for t, p in zip(texts, plain)]


def loaded(spec: str) -> WordTokenizer:
    """This worker process's tokenizer for ``spec``, kept from task to task."""
    return kept(("tokenizer", hash(spec)), lambda: WordTokenizer(spec))
