"""Text counts against plain Python, and learned rules on documents with known faults. All texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pomill.llm import quality as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "a a a a", "x\n\n x\nx\n x", "é ü|<>\x0b##\x1cb", "a b c d a b c " * 3000]
    texts += ["".join(rng.choices(["a", "b", "cé", " ", " ", "\n", "#", "\t"], k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = Q.text_counts(docs.drop("n_words")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: counts(t) for i, t in enumerate(texts)}


def corpus(spark, n=500):
    rng, rows, labels = random.Random(8), [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefg", k=rng.randrange(2, 9))) for _ in range(rng.randrange(60, 300))]
        fault = rng.choice(["symbols", "capitals", None, None, None, None])
        if fault:
            words = [w + "%%%" if fault == "symbols" else w.upper() if rng.random() < 0.8 else w for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(fault is None), 0))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_rules_learned_from_half_the_labels_judge_the_rest(spark):
    docs, labels = corpus(spark)
    judged = {r.doc_id: r.kept for r in Q.judge_quality(docs, labels.where("doc_id % 2 = 0")).collect()}
    held = [r for r in labels.collect() if r.doc_id % 2]
    assert sum(judged[r.doc_id] == bool(r.quality) for r in held) >= 0.97 * len(held)
    assert all(judged[r.doc_id] for r in held if r.quality)


def test_short_and_repeating_texts_fail_and_without_labels_the_rest_stays(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, "w " * 80), (3, "short"), (4, None), (5, good), (5, good)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (99, 0)], "doc_id long, quality int")
    judged = Q.judge_quality(docs, none).collect()
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in judged) == [(1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, False, True), (5, False, True)]
    assert Q.judge_quality(docs.limit(0), none).isEmpty()


def test_rules_read_as_conditions(spark):
    docs, labels = corpus(spark, 300)
    counted = Q.features(Q.text_counts(docs)).join(labels, "doc_id").select((F.col("quality") == 0).alias("bad"), (F.col("doc_id") % 3 != 0).alias("growing"), *Q.FEATURES)
    rules = Q.learn_rules(counted)
    assert 1 <= len(rules) <= 4 and any(str(c).startswith("symbols_a_word > ") for rule in rules for c in rule)
