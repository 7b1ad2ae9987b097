"""Document quality by a learned decision list over simple counts of each text.

A decision list is an ordered list of rules such as "symbols a word over 0.31
and words over 80: drop". It is learned by sequential covering (Cohen, "Fast
Effective Rule Induction", 1995): grow a rule condition by condition on one part
of the labelled documents until it covers bad ones only, prune it on the other
part, set aside what it covers, and go on while new rules hold up. The result
is one Spark expression that anyone can read.

Counting, learning and judging all run as DataFrame functions. Learning sees
sums over all labelled documents; only counts by feature and value range reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: A rule must drop bad documents in at least this share of the pruning documents that it covers, and cover this many.
LEAST_PRECISION, LEAST_COVERED = 0.95, 5
#: Value ranges told apart in each feature, for good and for bad documents.
RANGES = 24

FEATURES = ("n_words", "word_length", "symbols_a_word", "capitals_a_character", "marks_a_word", "repeated_lines_a_word", "repeated_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    """How many of the characters a text has."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))


def repeated_word_count(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text.

    Runs are sorted by hash, so equal ones are neighbours; the places of those
    are sorted again, and each adds the words up to the next such place.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
    repeated = lambda s: F.filter(F.transform(s, lambda x, i: F.when(same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)), x["at"])), lambda at: at.isNotNull())
    covered = lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return F.when(F.size(words) >= 3, _let(F.sort_array(runs), lambda s: _let(F.sort_array(repeated(s)), covered))).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add counts of each whole ``text``: words and characters in them, symbols, repeated lines and words, capitals and marks.

    A null text counts as one without words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, WORD_BREAK, "")).cast("long").alias("word_chars"),
        _removed(text, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, repeated_word_count).cast("long").alias("n_repeat_words"),
        _removed(text, "[A-Z]+").cast("long").alias("n_capitals"),
        _removed(text, "[!?]+").cast("long").alias("n_marks"),
    )
    return docs.select("*", counts.alias("_counts")).select(*docs.columns, "_counts.*")


def features(counts: DataFrame) -> DataFrame:
    """Add what rules judge by, mostly shares, so that a text's length does not decide."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns(
        {
            "word_length": share("word_chars", "n_words"),
            "symbols_a_word": share("n_symbols", "n_words"),
            "capitals_a_character": share("n_capitals", "word_chars"),
            "marks_a_word": share("n_marks", "n_words"),
            "repeated_lines_a_word": share("n_dup_lines", "n_words"),
            "repeated_words": share("n_repeat_words", "n_words"),
        }
    )


@dataclass(frozen=True)
class Condition:
    """A feature above a threshold, or not above it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that covers one drops it, and the rest stay."""
    return reduce(lambda rest, rule: F.when(covers(rule), False).otherwise(rest), reversed(rules), F.lit(True))


def _thresholds(labelled: DataFrame, names: tuple[str, ...]) -> dict[str, list[float]]:
    """Values that part each feature into ranges with about equally many good, and equally many bad documents."""
    shares = [(i + 0.5) / RANGES for i in range(RANGES)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in names]).collect()
    return {f: sorted({v for row in found for v in row[f] or []}) for f in names}


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that gains most, and how many good documents are among ``rows``."""
    ranges = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.size(F.filter(F.array(*map(F.lit, cuts)), lambda t: t < F.col(f))).alias("passed")) for f, cuts in thresholds.items() if cuts
    ])
    counted = rows.select("bad", F.explode(ranges).alias("r")).groupBy("r.feature", "r.passed").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    best, most, good = None, 0.0, 0
    for f, cuts in thresholds.items():
        by_range = {r.passed: (r.bad, r.good) for r in counted if r.feature == f}
        bad, good = (sum(v[k] for v in by_range.values()) for k in (0, 1))
        for i, cut in enumerate(cuts):
            for above in (True, False):
                p, n = (sum(v[k] for passed, v in by_range.items() if (passed > i) == above) for k in (0, 1))
                gain = p * (log2(p / (p + n)) - log2(bad / (bad + good))) if p else 0.0
                if gain > most + 1e-9:
                    best, most = Condition(f, above, cut), gain
    return best, good


def learn_rules(labelled: DataFrame, names: tuple[str, ...] = FEATURES) -> list[Rule]:
    """A decision list from rows with the features ``names``, ``bad`` (boolean) and ``growing`` (boolean, which part a row is of).

    Without bad documents, or where no rule holds up, the list is empty and
    keeps everything.
    """
    rest, rules = labelled, []
    thresholds = _thresholds(labelled, names)
    while any(thresholds.values()):
        grown: list[Condition] = []
        covered = rest.where("growing")
        while True:
            condition, good = _best_condition(covered, thresholds)
            if condition is None or not good:
                break
            grown.append(condition)
            covered = covered.where(condition.column())
        if not grown:
            return rules
        starts = [tuple(grown[: k + 1]) for k in range(len(grown))]
        sums = rest.where("NOT growing").agg(*[c for rule in starts for c in (F.count_if(covers(rule) & F.col("bad")), F.count_if(covers(rule) & ~F.col("bad")))]).first()
        # The shortest of the best: conditions that only fit the growing part go.
        bad, good, rule = max(((sums[2 * k], sums[2 * k + 1], rule) for k, rule in enumerate(starts)), key=lambda r: ((r[0] - r[1]) / max(r[0] + r[1], 1), -len(r[2])))
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            return rules
        rules.append(rule)
        rest = rest.where(~covers(rule))
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts of each text, ``base_failed`` and ``kept`` for every document.

    Texts of fewer than 50 words, or with over half of their words in repeated
    runs, fail in any case. A decision list learned from ``labels`` (``doc_id,
    quality``, 0 for bad) judges the others. Labels that are null or without a
    document teach nothing; repeated rows are judged each. An empty table gives
    no rows.
    """
    counted = features(stored(text_counts(docs.select("doc_id", "text")).drop("text"), "text-counts"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    judged = counted.withColumn("base_failed", failed)
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled = judged.where("NOT base_failed").join(known, "doc_id").select("bad", (F.xxhash64("doc_id") % 3 != 0).alias("growing"), *FEATURES)
    rules = learn_rules(stored(labelled, "labelled-counts"))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop(*[f for f in FEATURES if f != "n_words"])
