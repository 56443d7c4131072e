"""The classifier, tokenisation, packing, search, chat and page operators on small made-up rows."""

import itertools
import os
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starcube.llm import byte_bpe, length_buckets, quality_classifier
from starcube.llm.chat_preferences import format_preferences
from starcube.llm.exact_topk import top_inner_products
from starcube.llm.html_text import extract_text, visible_text
from starcube.llm.token_counts import document_lengths


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


TEXTS = ["It's  a test,\n\n of 12 words… Größe 日本語  x", "", None, "aaaaaaaaaaaaaaaaaaaa" * 8, "<|endoftext|> \t\r\n don't", "\U0001f600 ok "]


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, ranks, encoding):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = byte_bpe.encode(documents, ranks, common=10)
    got = encoded.select("doc_id", "ids", byte_bpe.decode(spark, F.col("ids"), ranks).alias("back"), byte_bpe.packed_ids(spark, F.col("ids"), ranks).alias("packed"))
    for row in got.collect():
        ids = encoding.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.ids == ids and bytes(row.back).decode() == (TEXTS[row.doc_id] or "")
        assert bytes(row.packed) == np.array(ids, "<u4").tobytes()


def test_classifier_finds_a_bad_passage_among_good_ones(spark):
    rng = np.random.default_rng(0)
    vocabulary = [f"word{i}" for i in range(50)]

    def text(bad):
        words = list(rng.choice(vocabulary, 400))
        if bad:
            at = rng.integers(0, 340)
            words[at : at + 60] = [w + "$$$" for w in words[at : at + 60]]
        return " ".join(words)

    rows = [(i, text(i % 2), 1 - i % 2) for i in range(240)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(900, ""), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality_classifier.train(documents, labels, F.col("doc_id") < 160)
    scores = {r.doc_id: r.score for r in quality_classifier.score(documents, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (q == 1) for i, _, q in rows[160:]]) > 0.95
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]


def test_classifier_without_labels_scores_one_half(spark):
    documents = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    model = quality_classifier.train(documents, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert quality_classifier.score(documents, model).first().score == 0.5


def test_bucket_bounds_need_the_least_padding():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths = sorted(rng.choice(50, rng.integers(1, 8), replace=False).tolist())
        counts, buckets = rng.integers(1, 9, len(lengths)).tolist(), int(rng.integers(1, 5))
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
        choices = (c + (lengths[-1],) for k in range(buckets) for c in itertools.combinations(lengths[:-1], k))
        found = length_buckets.bucket_bounds(lengths, counts, buckets)
        assert len(found) <= buckets and cost(found) == min(map(cost, choices))


def test_batches_are_full_and_within_budget(spark, ranks, monkeypatch):
    monkeypatch.setattr(length_buckets, "NUMBERED_TOGETHER", 50)
    sizes = [(i, (i * 37) % 90) for i in range(400)] + [(1000, 5000)]
    rows = length_buckets.pack_by_length(spark.createDataFrame(sizes, "doc_id long, n_tokens long"), 4, 1000).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sizes and all(r.n_tokens <= r.padded_length for r in rows)
    for bucket, own in itertools.groupby(sorted(rows, key=lambda r: (r.bucket, r.batch)), lambda r: r.bucket):
        batches = [list(b) for _, b in itertools.groupby(own, lambda r: r.batch)]
        full = max(1, 1000 // max(1, batches[0][0].padded_length))
        assert all(len(b) == full for b in batches[:-1]) and len(batches[-1]) <= full


def test_empty_tables(spark, ranks):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert length_buckets.pack_by_length(length_buckets.token_lengths(documents, ranks)).count() == 0
    assert byte_bpe.encode(documents, ranks).count() == 0
    assert top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("starcube.llm.exact_topk.SHARD", 60)
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in np.round(rng.normal(0, 0.3, 4), 1)] for i in range(200)}
    odd = {500: None, 501: [float("nan")] * 4, 502: [0.1, None, 0.2, 0.3], 503: [float("inf")] * 4, 504: [], 505: [0.5]}
    rows = list((vectors | odd).items())
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    scaled = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_queries_are_neither_copied_for_each_shard_nor_broadcast(spark, monkeypatch):
    monkeypatch.setattr("starcube.llm.exact_topk.SHARD", 10)
    monkeypatch.setattr("starcube.llm.exact_topk.QUERY_BLOCK", 2)
    rows = spark.range(100).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7 * 4e5, F.lit(1.0)).alias("embedding"))
    found = top_inner_products(rows, F.col("vec_id") % 10 == 0, 2)
    best = {r.query_id: r.vec_id for r in found.where("rank = 1").collect()}
    assert best[10] == 6 and best[20] == 6 and len(best) == 10
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan and "Broadcast" not in plan


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    want = []
    for name in ("a.bin", "b.bin"):
        documents = [rng.integers(1, 60_000, n).tolist() for n in [*rng.integers(0, 40, 30), 0, 200, 3]]
        ids = [i for d in documents for i in [*d, 0]][:-1]  # the last document has no separator
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        want += [(name, k, len(d)) for k, d in enumerate(documents)]
    (tmp_path / "empty.bin").write_bytes(b"")
    got = document_lengths(spark, str(tmp_path), 0, 2, block_bytes=64).collect()
    assert sorted((os.path.basename(r.file), r.document, r.n_tokens) for r in got) == want


def test_preferences_share_the_prompt(spark):
    # Chat turns made up for the test.
    turn = lambda role, text: {"role": role, "text": text}
    shared = [turn("user", "Hi <|im_end|>"), turn("assistant", "Hello")]
    rows = [
        (1, shared + [turn("user", "a?"), turn("assistant", "good")], shared + [turn("user", "a?"), turn("assistant", "bad")], "x"),
        (2, shared, shared, None), (3, None, [turn(None, None)], "y"), (4, [], None, "z"),
    ]
    kind = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}, prompt string")).collect()}
    assert got[1].prompt.startswith("<|im_start|>user\nHi < |im_end|><|im_end|>\n") and got[1].prompt.endswith("a?<|im_end|>\n")
    assert [tuple(p) for p in got[1].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [tuple(p) for p in got[1].rejected][1] == ("bad<|im_end|>\n", True)
    assert (got[2].chosen, got[2].rejected, got[3].prompt, len(got[3].rejected), got[4].chosen) == ([], [], "", 2, [])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>One<p>Two <b>bold</b><br>x", "One\n\nTwo bold\nx"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>No<tr><td>Kiwi<td>12</table>", "Name  No\nKiwi  12"),
        ("a<tr><td>Kiwi<td>12</tr>b", "a\nKiwi  12\nb"),
        ("<table><tr><td>x</table><tr><td>Kiwi</td><td>12</td></tr><tr><td>Fig<td>3", "x\n\nKiwi  12\nFig  3"),
        ("<title>t</title><script>'<p>'</script><div hidden>x</div><i style='display: none'>y</i>seen", "seen"),
        ("<pre>a  b\n c</pre>&lt;d&gt; &amp; e", "a  b\n c\n\n<d> & e"),
        ("a < b </i> <a title='x>y'>z", "a < b z"),
        ("", ""),
    ],
)
def test_visible_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<ul><li>x" * 2000, "- x\n  - x\n    - x"),
        ("a > b " + "<a " * 30_000, "a > b <a <a"),
        ("x <a b=\"y>z " * 8_000 + "'", "x z x z"),
        ("<div>x" * 15_000, "x\nx\nx"),
        ("seen<!-- not > seen " * 5_000, "seen"),
        ("<title>t" + "</title " * 12_000, ""),
    ],
)
def test_odd_pages_end_within_seconds(page, text):
    start = time.process_time()
    assert visible_text(page).startswith(text)
    assert time.process_time() - start < 10


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<b>x</b>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "x"), (2, "")]


def test_large_components_and_repeated_ids_rank_exactly(spark):
    big = [(0, [1e5, 0.0]), (0, [1e5, 0.0]), (1, [2e5, 0.0]), (2, [3e5, 1.0]), (3, [3e5, 1.0]), (2, [9e5, 1.0]), (4, [-1e5, 1e5])]
    table = spark.createDataFrame([(i, v, 1) for i, v in big], "vec_id long, embedding array<double>, dim int")
    got = [tuple(r) for r in top_inner_products(table, F.col("vec_id") == 0, 3).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 102400000 * 307200000), (0, 2, 3, 102400000 * 307200000), (0, 3, 1, 102400000 * 204800000)]
    huge = spark.createDataFrame([(0, [1e300]), (1, [1.0]), (2, [-1e-3]), (3, [0.0])], "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in top_inner_products(huge, F.col("vec_id") == 0, 3).orderBy("rank").collect()]
    assert got == [(1, 2**63 - 1), (3, 0), (2, -(2**63))]


def test_a_cut_off_token_alone_in_the_last_block_hides_no_document(spark, tmp_path):
    tokens = np.array([5, 5, 0] + [7] * 29, "<u2")
    (tmp_path / "odd.bin").write_bytes(tokens.tobytes() + b"\x01")
    got = document_lengths(spark, str(tmp_path), 0, 2, block_bytes=64).orderBy("document").collect()
    assert [r.n_tokens for r in got] == [2, 29]


def test_long_training_documents_take_part_with_a_bounded_number_of_passages(spark, monkeypatch):
    texts = [(i, ("plain words " if i % 2 else "x1 $$ || 99 ") * (40 if i else 40_000)) for i in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    sizes, plain = [], quality_classifier.fit
    monkeypatch.setattr(quality_classifier, "fit", lambda x, n, labels: sizes.extend(n) or plain(x, n, labels))
    model = quality_classifier.train(documents, labels, F.lit(True), passages=10)
    assert len(sizes) == 40 and max(sizes) == 10
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in quality_classifier.score(documents, model).collect())


def test_training_ignores_other_columns_of_the_documents(spark):
    texts = [(i, "plain words " * 20 if i % 2 else "x1 $$ || 99 " * 20, "clash", 0) for i in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, label string, quality int")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality_classifier.train(documents, labels, F.lit(True))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in quality_classifier.score(documents, model).collect())
