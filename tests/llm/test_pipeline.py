"""The whole pipeline over the smallest input, and its stages on rows with repeated or missing ids."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_stopped_run_goes_on_and_returns_the_cleaned_texts(spark, small_dir, tmp_path, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:4], ("packing", stopped)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, stopped) for name, _ in stages[:4]), stages[4]])
    packed = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0.5 * documents.count() < packed.count() <= documents.count()
    assert packed.select("doc_id").distinct().count() == packed.count()
    cleaned = spark.read.parquet(dict(spark.read.parquet(f"{tmp_path}/finished").collect())["repeated_passages"])
    assert packed.select("doc_id", "text").exceptAll(cleaned.select("doc_id", "text")).count() == 0 == cleaned.count() - packed.count()


def test_packing_keeps_rows_with_repeated_or_missing_ids_and_takes_empty_tables(spark):
    # Texts made up for the test.
    rows = [(1, "a b"), (1, "c"), (None, "d e f"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "")
    assert sorted(map(str, packed.select("doc_id", "text").collect())) == sorted(map(str, docs.collect()))
    assert corpus_pipeline.pack(spark, docs.where(F.lit(False)), "").count() == 0


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark):
    # Texts made up for the test.
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    frame = lambda *rows: spark.createDataFrame([(i, t, "xx", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    rows = lambda docs: sorted((r.doc_id or 0, r.text) for r in docs.collect())
    mixed = frame((1, text("a")), (1, "too short"), (None, "short too"), (None, text("b")))
    assert rows(corpus_pipeline.drop_malformed(spark, mixed, "")) == [(0, text("b")), (1, text("a"))]
    copies = frame((None, text("a")), (2, text("a")), (2, text("a")), (3, text("a")), (None, text("b")), (None, text("b")))
    assert rows(corpus_pipeline.drop_near_duplicates(spark, copies, "")) == [(0, text("b")), (2, text("a"))]
    shared = frame((None, "x " + text("a")), (5, "y " + text("a")), (5, "z " + text("a")))
    cut = rows(corpus_pipeline.cut_repeated_passages(spark, shared, ""))
    assert [i for i, _ in cut] == [0, 5, 5] and sum("a30" in t for _, t in cut) == 1 and cut[0] == (0, "x")
