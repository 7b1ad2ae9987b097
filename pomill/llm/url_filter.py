"""Allow and block rules for urls, kept as a sorted array of 64-bit digests.

A rule is a host and the beginning of a path, such as ``example.com/en/``, and
holds for the host and its subdomains. All rules lie in one array sorted by
the xxhash of their text. Spark ships its files once to every executor, where
the workers map it into memory and share it. A url is judged by looking up
each of its host suffixes, up to the longest host of a rule, with each rule path length in use, by vectorised
binary search; a digest counts only if the rule's full text is the same.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


class DigestArray:
    """Texts with a verdict each, found by digest and confirmed by their text."""

    def __init__(self, stem: str):
        self.keys, self.ends, self.blob, self.blocks = (np.load(f"{stem}-{name}.npy", mmap_mode="r") for name in ("keys", "ends", "blob", "blocks"))

    @staticmethod
    def save(stem: str, verdicts: Mapping[str, str]) -> list[str]:
        """Write the arrays for ``{text: "allow" or "block"}`` to files whose paths begin with ``stem``, and return these."""
        texts = sorted(verdicts, key=digest)
        raw = [t.encode() for t in texts]
        arrays = {
            "keys": np.array([digest(t) for t in texts], np.uint64), "ends": np.cumsum([0, *map(len, raw)], dtype=np.int64),
            "blob": np.frombuffer(b"".join(raw) or b"\0", np.uint8), "blocks": np.array([verdicts[t] == "block" for t in texts], bool),
        }
        for name, array in arrays.items():
            np.save(f"{stem}-{name}.npy", array)
        return [f"{stem}-{name}.npy" for name in arrays]

    def find(self, texts: list[str]) -> np.ndarray:
        """Index of each text, or -1."""
        probes = np.fromiter(map(digest, texts), np.uint64, len(texts))
        first, last = np.searchsorted(self.keys, probes, "left"), np.searchsorted(self.keys, probes, "right")
        found = np.full(len(texts), -1, np.int64)
        for i in np.flatnonzero(last > first):
            wanted = texts[i].encode()
            found[i] = next((k for k in range(first[i], last[i]) if self.blob[self.ends[k] : self.ends[k + 1]].tobytes() == wanted), -1)
        return found


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Mapping[str, str], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides; of equally long ones, that with the
    longer host. Urls that no rule fits get ``default`` and a null rule, and so
    do null urls and urls without ``://``, whose host and path are empty.
    Repeated rows are judged once each.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    for path in DigestArray.save(os.path.join(tempfile.mkdtemp(), name), rules):
        spark.sparkContext.addFile(path)
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    longest = max((r.index("/") for r in rules), default=0)

    @F.pandas_udf("rule string, blocks boolean")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        known = DigestArray(SparkFiles.get(name))
        probes, rows = [], []
        for row, (h, p) in enumerate(zip(host, path)):
            for k in range(max(0, len(h) - longest), len(h)):
                if k == 0 or h[k - 1] == ".":
                    probes += [h[k:] + p[:n] for n in lengths if n <= len(p)]
            rows += [row] * (len(probes) - len(rows))
        found = known.find(probes)
        best: list[str | None] = [None] * len(host)
        blocks = [None] * len(host)
        for i in np.flatnonzero(found >= 0):
            row, rule = rows[i], probes[i]
            rank = lambda r: (len(r), r.index("/"))
            if best[row] is None or rank(rule) > rank(best[row]):
                best[row], blocks[row] = rule, bool(known.blocks[found[i]])
        return pd.DataFrame({"rule": pd.Series(best, dtype=object), "blocks": pd.Series(blocks, dtype=object)})

    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")).withColumn("found", judge("host", "path"))
    verdict = F.when(F.col("found.blocks"), "block").when(~F.col("found.blocks"), "allow").otherwise(default)
    return parts.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))
