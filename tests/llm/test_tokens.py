"""Token ids, token files and packing against plain encodings and brute force."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pomill.llm.packing import cut, pack_documents, plan
from pomill.llm.token_files import pack_blocks, read_token_files, unpack_blocks, write_token_files
from pomill.llm.tokens import WordTokenizer, tokenizer_file

# Made-up texts with odd white space, long runs and symbols.
TEXTS = [
    "One two, three.\nFour  five\n\nsix", "", " ", "\n", " lead and trail ", "tab\tand\u00a0space here", "it's we'll 12 34a5 %%% ***\nx", "ß äöü — ¿qué? 日本語 text",
    "word " * 3000 + "end", "a\n b", "a \nb", "a\x1c b", "<|endoftext|> inside a text", "\x00 zero", None, "One two, three.\nFour  five\n\nsix",
]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file()


@pytest.fixture(scope="module")
def expected(spec):
    plain = Tokenizer.from_str(spec)
    return [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("max_words", [0, 3, 1000])
def test_words_encode_like_whole_texts(spec, expected, max_words):
    tokenizer = WordTokenizer(spec, max_words)
    for _ in range(2):
        got = tokenizer.encode([t or "" for t in TEXTS])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == expected
    assert len(tokenizer.words) <= max_words


def test_marks_after_words_are_encoded_apart(spec):
    tokenizer = WordTokenizer(spec)
    tokenizer.encode(["the end, the end. end\nend."])
    assert len(tokenizer.words) == len({"\nthe", " the", " end", "\nend", ",", "."})


@pytest.mark.parametrize("max_words", [5, 1000])
def test_random_mixtures_encode_like_whole_texts(spec, max_words):
    rng, plain, tokenizer = np.random.default_rng(3), Tokenizer.from_str(spec), WordTokenizer(spec, max_words)
    parts = ["a", "The", "it's", "é", "語", "7", "'", ",", ".", "..", " ", " ", " ", "\n", "\t", "\u00a0", "$"]
    for _ in range(20):
        texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(50)]
        assert [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 10_001, dtype=np.uint32)
    lengths, planes = pack_blocks(ids, block=4096)
    assert lengths == [4096, 4096, 1809] and len(planes) == 12
    assert (unpack_blocks(lengths, planes) == ids).all()
    assert pack_blocks(ids[:0]) == ([], [])


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, length string").repartition(3)


def test_token_files_hold_every_document_in_order(spark, spec, expected, tmp_path):
    order = np.random.default_rng(2).permutation(len(TEXTS)).tolist()
    docs = documents(spark, [(k * 7, TEXTS[k], "clash", None) for k in order])
    write_token_files(docs, str(tmp_path / "files"), spec, end_id=2)
    rows = read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    start = 0
    for k, row in enumerate(rows):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"], row["n_tokens"], ids) == (k * 7, start, len(ids), [*expected[k], 2])
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_empty_table_gives_no_rows(spark, spec, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "files"), spec, end_id=2)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert pack_documents(documents(spark, []), spec).count() == 0


def test_only_long_documents_are_cut():
    assert cut(5, 8) == [(0, 5)]
    assert cut(8, 8) == [(0, 8)]
    assert cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def sequences(counts, capacity):
    """Fill every sequence of a plan, by brute force."""
    rows, total = plan(counts, capacity)
    filled = {}
    for length, number in counts.items():
        own = rows[rows[:, 0] == length]
        for rank in range(number):
            _, first, sequence, offset = own[own[:, 1] <= rank][-1]
            filled.setdefault(int(sequence + rank - first), []).append((int(offset), length))
    assert set(filled) == set(range(total))
    return filled


@pytest.mark.parametrize("seed", range(20))
def test_plan_fills_sequences_without_gaps_or_overlaps(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 60))
    lengths, numbers = np.unique(rng.integers(1, capacity + 1, rng.integers(1, 400)), return_counts=True)
    counts = dict(zip(lengths.tolist(), numbers.tolist()))
    filled = sequences(counts, capacity)
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
        assert sum(3 * length > capacity for _, length in pieces) <= 2
    least = max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    assert len(filled) <= 1.25 * least + 1


def test_packed_pieces_cover_every_document(spark, spec, expected):
    docs = documents(spark, [(k, t, None, "clash") for k, t in enumerate(TEXTS)])
    rows = pack_documents(docs, spec, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(range(len(TEXTS)))
    for doc, pieces in by_doc.items():
        ids, at = np.array([*expected[doc], 0], "<u4"), 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at) and (k == 0 or r["length"] == 64)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
