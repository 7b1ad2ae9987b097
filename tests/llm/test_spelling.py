"""Word counts and variants against plain Python that compares all words. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

from pomill.llm import spelling as S


def plain_counts(rows, every):
    found = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += 1
    return found


def test_word_counts(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(["ab", "É", "é", "×", "Z", " ", "ł", "́", "-", "\n", "漢"], k=rng.randrange(200)))) for i in range(80)] + [(80, None), (81, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.word: r.n for r in S.word_counts(docs, misspelt=3).collect()} == plain_counts(rows, 3)


def apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-m, v) for v, m in words.items() if apart(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in words.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_variants_equal_all_words_compared(spark, monkeypatch):
    monkeypatch.setattr(S, "CELL", 40)  # so that words lie in many cells
    rng = random.Random(9)
    counts = {}
    for _ in range(150):  # invented words, each with some variants of other frequency
        word = "".join(rng.choices("abcdeéß", k=rng.randrange(5, 10)))
        for _ in range(rng.randrange(1, 6)):
            counts[word] = rng.choice([4, 5, 24, 25, 26, 125, 700, 4000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "ab"]) + word[at + 1 :]
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "x" * 300: 9, "x" * 301: 90}
    found = S.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert len(found) == len(expected(counts))


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([], "word string, n long")).isEmpty()
