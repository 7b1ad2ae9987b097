"""The corpus pipeline, stage by stage, on the sample documents."""

import os
import re

import pytest

import corpus_pipeline
from pomill.llm.secret_scan import find_secrets


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    base, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("stages")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = {"documents": docs}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        kept[name] = docs = spark.read.parquet(f"{folder}/{k}")
    return kept


def test_stages_keep_the_columns_and_only_drop_documents(stages):
    *inner, _ = stages.values()
    ids = [{r["doc_id"] for r in df.collect()} for df in inner]
    assert all(df.dtypes == inner[0].dtypes for df in inner)
    assert all(df.count() == len(i) for df, i in zip(inner, ids))
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert len(ids[-1]) > len(ids[0]) / 2


def test_documents_with_words_pass_language_identification(stages):
    words = {r["doc_id"] for r in stages["documents"].collect() if re.search(r"[^\W\d_]", r["text"] or "")}
    assert {r["doc_id"] for r in stages["language identification"].collect()} == words


def test_no_secrets_remain(stages):
    before, after = stages["benchmark decontamination"], stages["secret scan"]
    assert find_secrets(before).where("size(spans) > 0").count() > 0
    assert find_secrets(after).where("size(spans) > 0").count() == 0
    assert all(r["n_chars"] == len(r["text"]) for r in after.collect())


def test_all_that_remains_is_packed(stages):
    assert {r["doc_id"] for r in stages["packing"].collect()} == {r["doc_id"] for r in stages["secret scan"].collect()}


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, data_root):
    """Rows with one id or none; the password is made up for this test."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string"
    secret = "password = aB3dE5gH7jK9mN"
    rows = [(3, "these are plain words", "en", "a", 21, "x"), (3, "12 + 34", "en", "a", 7, "y"), (None, f"mine is {secret}", None, "b", None, "z"), (8, None, "en", None, 0, None)]
    docs = spark.createDataFrame(rows, columns)
    spoken = corpus_pipeline.with_language(spark, docs, data_root)
    assert {(r["row"], r["lang"]) for r in spoken.collect()} == {("x", "en"), ("z", "en")}
    clean = {r["row"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.without_secrets(spark, docs, data_root).collect()}
    assert clean == {"x": ("these are plain words", 21), "y": ("12 + 34", 7), "z": ("mine is [SECRET]", None), None: (None, 0)}


def test_near_duplicates_are_told_by_text_not_by_id(spark, data_root):
    """Made-up documents with one id or none; one text is there twice."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, text("a"), "a"), (None, text("b"), "b"), (3, text("c"), "c"), (3, text("d"), "d"), (4, text("d"), "d"), (None, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, data_root)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == ["a", "b", "c", "d", "none"]


def test_leaks_are_told_by_text_not_by_id(spark, tmp_path):
    """Made-up documents with one id or none; one of each contains the item."""
    item = " ".join(f"item{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"before {item} after", "leak"), (None, "a clean text", "a"), (3, item, "leak"), (3, "another clean text", "b"), (4, None, "none"), (5, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    stay = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert stay.columns == docs.columns
    assert sorted(r["row"] for r in stay.collect()) == ["a", "b", "empty", "none"]


def test_documents_stay_where_no_language_can_be_learned(spark, data_root):
    rows = [(1, "these are plain words", None), (2, "12 + 34", None), (3, None, None), (4, "", None), (5, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {(r["doc_id"], r["lang"]) for r in corpus_pipeline.with_language(spark, docs, data_root).collect()} == {(1, None), (5, None)}
