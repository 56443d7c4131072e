"""Rules that reject documents whose text is malformed or unlike its language.

Base rules count words and repeated passages. The verdict on what is left
compares distributions: a document's shares of character classes and of its
language's commonest words, each against the shares in the whole corpus
of that language, by Jensen-Shannon distance (0 for equal shares, 1 for
disjoint ones). Short texts have erratic shares, so minimum lengths guard both,
and the distance allowed between words rises as a text gets shorter.

Everything is a DataFrame expression, and nothing but sums leaves a document's
own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.columns import let, words
from starcube.llm.storage import written

WINDOW = 5
#: Patterns of the character classes beside white space; the rest is mostly small letters.
CLASSES = {"capital": "\\p{Lu}", "digit": "\\p{Nd}", "symbol": "[#*$%&|<>]", "other_sign": "[\\p{P}\\p{S}&&[^#*$%&|<>]]"}
COMMON = 24
MIN_CHARS, MIN_WORDS, MIN_CORPUS_WORDS = 200, 60, 5_000
#: The share of all words or documents that makes a language frequent, so there are at most 20,000 such.
FREQUENT_SHARE = 1e-4
MAX_CLASS_DISTANCE = 0.3
#: A text of n words may be as far as the root of MAX_WORD_DISTANCE² + WORD_NOISE / n. A text of 60 words or more
#: without any common word is further away if these make up 24% of its language.
MAX_WORD_DISTANCE, WORD_NOISE = 0.2, 5


def window_hashes(tokens: Column, width: int = WINDOW) -> Column:
    """A hash for each run of ``width`` words."""
    return let(tokens, lambda w: F.transform(F.slice(w, F.lit(width), F.size(w)), lambda x, i: F.xxhash64(*(F.get(w, i + k) for k in range(width - 1)), x)))


def repeated_window_words(hashes: Column, width: int = WINDOW) -> Column:
    """How many words lie in runs that occur twice or more in the text, from the ``hashes`` of all runs."""
    keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(keyed, lambda k: F.filter(k, lambda x, j: (F.get(k, j - 1).h == x.h) | F.coalesce(F.get(k, j + 1).h == x.h, F.lit(False))))
    places = F.sort_array(F.transform(twice, lambda x: x.i))
    reach = let(places, lambda p: F.transform(p, lambda x, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - x, F.lit(width)))))
    covered = F.aggregate(reach, F.lit(0), lambda a, b: a + b)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\t-\\r ]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """What the rules need of each document, from one pass over the texts.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, classes (characters of each class) and lowered (the words in
    lower case, parted by single spaces).
    """
    base = documents.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = base.withColumn("words", words(F.col("text")))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length("text").cast("long").alias("n_chars"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("hashes"),
        F.lower(F.array_join("words", " ")).alias("lowered"),
        *(F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in CLASSES.items()),
    )
    named = [F.col(name) for name in CLASSES]
    white = F.col("n_chars") - F.col("word_chars")
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines",
        repeated_window_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.array(white, *named, F.col("word_chars") - sum(named[1:], named[0])).alias("classes"),
        "lowered",
    )


def language_references(measured: DataFrame) -> DataFrame:
    """(ref_lang, frequent, ref_classes, common, ref_words) of each language.

    ``ref_classes`` counts characters by class, ``ref_words`` the ``common``
    words, followed by all other words. All three are null for a language with
    little text. ``frequent`` languages hold ``FREQUENT_SHARE`` of all words or
    documents.
    """
    totals = measured.agg((F.sum("n_words") * FREQUENT_SHARE).alias("least_words"), (F.count(F.lit(1)) * FREQUENT_SHARE).alias("least_documents"))
    classes = F.array(*(F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 2)))
    sums = measured.groupBy(F.col("lang").alias("ref_lang")).agg(F.sum("n_words").alias("all_words"), F.count(F.lit(1)).alias("documents"), classes.alias("sums"))
    counts = measured.select("lang", F.explode(F.split("lowered", " ")).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("w"))
    rest = F.array(F.col("all_words") - F.aggregate("w", F.lit(0).cast("long"), lambda a, x: a + x.n))
    enough = lambda value: F.when(F.col("all_words") >= MIN_CORPUS_WORDS, value)
    return sums.join(top, F.col("ref_lang").eqNullSafe(F.col("lang")), "left").join(F.broadcast(totals)).select(
        "ref_lang",
        ((F.col("all_words") >= F.col("least_words")) | (F.col("documents") >= F.col("least_documents"))).alias("frequent"),
        enough(F.col("sums")).alias("ref_classes"),
        enough(F.transform("w", lambda x: x.word)).alias("common"),
        enough(F.concat(F.transform("w", lambda x: x.n), rest)).alias("ref_words"),
    )


def with_references(measured: DataFrame) -> DataFrame:
    """``measured`` with the reference of each document's language.

    Frequent languages are few, so theirs are broadcast. All others may be
    many, but none has many documents, so these meet in a shuffle.
    """
    references = written(language_references(measured))
    same = F.col("lang").eqNullSafe(F.col("ref_lang"))
    frequent = F.broadcast(references.where("frequent"))
    rare = measured.join(frequent, same, "left_anti").join(references.where("not frequent"), same)
    return measured.join(frequent, same).unionByName(rare)


def shannon_distance(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of equal length, between 0 and 1; null if either is empty."""

    def shares(x: Column) -> Column:
        return let(F.aggregate(x, F.lit(0.0), lambda s, n: s + n), lambda s: F.transform(x, lambda n: n / F.nullif(s, F.lit(0.0))))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.when(p == 0, 0.0))

    terms = F.zip_with(shares(a), shares(b), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)) / 2)


def apply_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row for each document: its counts, its two distances and the verdict ``kept``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept.

    A null text counts as an empty one. A distance is null where a guard
    forbids it: the text is short, or its language has little text in the
    corpus. Such a text is only judged by the base rules. Documents without a
    language are compared with each other.
    """
    measured = written(measures(documents, id_col, text_col, lang_col))
    joined = with_references(measured)
    # Each word stands between two spaces of its own, so equal neighbours both count.
    spaced = F.concat(F.lit(" "), F.replace(F.col("lowered"), F.lit(" "), F.lit("  ")), F.lit(" "))
    left = lambda text, w: F.octet_length(F.replace(text, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))
    common = let(spaced, lambda text: F.transform("common", lambda w: ((F.octet_length(text) - left(text, w)) / (F.octet_length(w) + 2)).cast("int")))
    word_counts = let(common, lambda c: F.concat(c, F.array(F.col("n_words").cast("int") - F.aggregate(c, F.lit(0), lambda a, b: a + b))))
    counted = joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b) >= MIN_CHARS, shannon_distance(F.col("classes"), F.col("ref_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_WORDS, shannon_distance(word_counts, F.col("ref_words"))).alias("word_distance"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    allowed = F.sqrt(MAX_WORD_DISTANCE**2 + WORD_NOISE / F.col("n_words"))
    far = F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > allowed, F.lit(False))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
