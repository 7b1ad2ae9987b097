"""Language identification on held-out rows."""

import os
import zlib

import numpy as np

from pomill.llm.jobs import document_languages
from pomill.llm.language import LanguageModel, identify_languages, profile, train_svm


def test_held_out_documents_are_recognised(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = document_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["lang"]]
    assert len(held) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.97


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")


def test_odd_rows(spark):
    rows = [(k, ["the house and the tree", "das Haus und der Baum", "la maison et le arbre"][k % 3], ["en", "de", "fr"][k % 3], None) for k in range(60)]
    odd = [(100, None, "en", None), (101, "", None, None), (102, "12 %% 34", "de", None), (103, "…—", "de", None), (104, "und das Haus", None, None), (104, "und das Haus", None, None), (None, "the tree", None, None)]
    got = [tuple(r) for r in identify_languages(documents(spark, rows + odd)).collect()]
    assert {r[0]: r[2] for r in got if r[0] in (100, 101, 102, 103)} == dict.fromkeys((100, 101, 102, 103), "und")
    assert [r[2] for r in got if r[0] == 104] == ["de", "de"]
    assert len(got) == 67


def test_nothing_to_learn_from(spark):
    assert [r["lang_pred"] for r in identify_languages(documents(spark, [(1, "some text", None, None)])).collect()] == ["und"]
    assert identify_languages(documents(spark, [])).count() == 0


def test_one_language_needs_no_machine():
    model = LanguageModel(np.stack([profile("some text")]), np.array(["en"], object))
    assert model.predict(np.stack([profile("other words")]))[0] == ["en"]


def test_svm_separates():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 10)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    positive = x[:, 0] > 0.1
    w = train_svm(x, positive)
    assert np.mean((x @ w[:-1] + w[-1] > 0) == positive) > 0.95
