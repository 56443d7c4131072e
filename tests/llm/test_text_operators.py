"""Operators on texts against plain versions of the same rules, with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starcube.llm import quality_rules, substring_dedup
from starcube.llm.components import connected_components
from starcube.llm.quality_rules import apply_rules
from starcube.llm.simhash_dedup import close_links, linked_fingerprints, near_duplicates, star
from starcube.llm.substring_dedup import remove_repeated_passages

# All texts are made up for the tests.
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = [
    f"one two {PASSAGE} three",
    f"{PASSAGE} four\n\tfive {PASSAGE}",
    "",
    None,
    " \n ",
    "a b a b a b a b a b a b a b a b a b a b a b a b a b a b",
    f"other start {PASSAGE}",
    f"one two {PASSAGE} three",
    "Grün is one word " + " ".join(f"w{i}" for i in range(300)),
    "short text & more $ signs | here\nshort text & more $ signs | here",
]
SCHEMA = "doc_id long, text string, lang string, n_words string, component_id int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, "xx", "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows_are_cut_where_they_start_later(documents):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        words = tokens(text)
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        want[i * 3] = (" ".join(w for w, c in zip(words, covered) if not c), len(words), sum(covered))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents).collect()}
    assert got == want


def test_rows_repeating_an_id_or_without_one_keep_their_words(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, PASSAGE)]
    kept = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_removed) for r in kept.collect()) == {(1, 0): 2, (None, 0): 1, (2, 30): 1}


@pytest.mark.parametrize("kinds, planned", [(400_000, 2), (10, 2), (3, 4)])
def test_a_very_common_phrase_overfills_no_bucket(spark, monkeypatch, kinds, planned):
    """Every 16th to 20th word starts the same phrase, with words of so many ``kinds`` between.

    No bucket holds more than ``planned`` times its share. With three kinds all
    grams are frequent, so the windows spread less evenly.
    """
    monkeypatch.setattr(substring_dedup, "HEAVY_SHARE", 1.0)
    rng = np.random.default_rng(5)
    first_gram = lambda phrase: int(substring_dedup.sequence_hashes(substring_dedup.word_hashes(phrase.encode().split()), 4)[0])
    phrase = min((f"as we all know{i}" for i in range(2_000)), key=first_gram)
    filler = lambda: " ".join(f"x{i}" for i in rng.integers(0, kinds, rng.integers(12, 17)))
    texts = [" ".join(f"{phrase} {filler()}" for _ in range(50)) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    buckets = 20
    heavy = substring_dedup.heavy_grams(table.select("doc_id", F.col("text").cast("binary").alias("text")), len(texts), buckets, 20)
    packed = substring_dedup.pack_runs(np.arange(len(texts)), [t.encode() for t in texts], 20, heavy, buckets)
    windows = Counter()
    for row in packed.to_pylist():
        windows[row["bucket"]] += int(np.frombuffer(row["counts"], np.int32).sum())
    assert max(windows.values()) <= planned * sum(len(t.split()) - 19 for t in texts) / buckets


def test_a_very_long_text_is_cut_like_a_short_one(spark):
    words = [f"w{i}" for i in range(200_000)]
    kept = remove_repeated_passages(spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["new", *words, "end"]))], "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_removed) for r in kept.collect()} == {1: (200_000, 0), 2: (200_002, 200_000)}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_share_the_smallest_id(documents):
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    got = near_duplicates(documents).collect()
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in got} == {d: (prints[d], group[d]) for d in prints}


def test_tree_finds_the_links_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    flip = lambda x: x ^ (np.uint64(1) << rng.integers(0, 64, len(x)).astype(np.uint64))
    points = np.unique(np.r_[base, flip(flip(base)), *(flip(np.repeat(base[:1], 60)) for _ in range(3))])
    want = star(len(points), *np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3))
    assert (star(len(points), np.arange(len(points)), close_links(points, np.ones(len(points), bool), 3)) == want).all()
    monkeypatch.setattr("starcube.llm.simhash_dedup.SHARD", 100)
    frame = spark.createDataFrame([(int(x),) for x in points.view(np.int64)], "fp long")
    roots = dict(connected_components(linked_fingerprints(frame, 3)).collect())
    groups = Counter(roots.get(int(x), int(x)) for x in points.view(np.int64))
    assert sorted(groups.values()) == sorted(Counter(want.tolist()).values())


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(5, 5), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert roots == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)}


def test_rule_counts_equal_a_plain_count(documents):
    got = {r.doc_id: r for r in apply_rules(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = tokens(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if tokens(x)]
        row = got[i * 3]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_text_unlike_its_language_is_rejected(spark):
    # Sentences and symbol noise made up for the test.
    common = "the cat sat on the mat and the dog lay by the door of the old house "
    words = [common + " ".join(f"word{(i * j) % 97}x" for j in range(60)) for i in range(1, 90)]
    noise = " ".join(f"w{i}&&&$$$***" for i in range(80))
    rows = [(i, t, "en") for i, t in enumerate([*words, noise])]
    rejected = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("not kept").collect()
    assert [r.doc_id for r in rejected] == [len(words)]


def test_text_without_its_languages_common_words_is_rejected(spark):
    # Two languages made up for the test, whose 24 common words make up a quarter of each.
    rng = np.random.default_rng(5)

    def text(language, common=0.25, n=300):
        return " ".join(f"{language}Common{rng.integers(24)}" if rng.random() < common else f"w{rng.integers(10**6)}" for _ in range(n))

    clean = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(200)]
    wrong = [(1000, text("b"), "a"), (1001, text("a"), "b"), (1002, text("a", 0), "a"), (1003, text("a", 0, 80), "a")]
    rejected = apply_rules(spark.createDataFrame([*clean, *wrong], "doc_id long, text string, lang string")).where("not kept").collect()
    assert sorted(r.doc_id for r in rejected) == [1000, 1001, 1002, 1003]


@pytest.mark.parametrize("share", [1e-4, 0.9])
def test_small_language_is_judged_in_a_large_corpus(spark, monkeypatch, share):
    # Texts and symbol noise made up for the test, as are the word counts of the large language.
    small = [(i, " ".join(f"word{(i * j) % 97}x" for j in range(100)), "xx") for i in range(1, 61)]
    noise = (0, " ".join(f"w{i}&&&$$$***" for i in range(80)), "xx")
    large = [(i, "a few words", "en") for i in range(1000, 1100)]
    plain = quality_rules.measures
    counted = lambda *a: plain(*a).withColumn("n_words", F.when(F.col("lang") == "en", 1_000_000).otherwise(F.col("n_words")).cast("long"))
    monkeypatch.setattr(quality_rules, "measures", counted)
    monkeypatch.setattr(quality_rules, "FREQUENT_SHARE", share, raising=False)
    found = {r.doc_id: r for r in apply_rules(spark.createDataFrame([*small, noise, *large], "doc_id long, text string, lang string")).collect()}
    assert len(found) == 161 and found[0].class_distance > 0.3 and not found[0].kept


@pytest.mark.parametrize("operator", [remove_repeated_passages, near_duplicates, apply_rules])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_of_kept_words_is_that_of_the_text(documents):
    row = remove_repeated_passages(documents).where("doc_id = 0").first()
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(" ".join(tokens(TEXTS[0])).encode()).hexdigest()
