"""Groups the spellings of a word: each word is led to a far commoner one that differs by one letter.

Comparing all words with each other is out of reach, and so is looking up every
possible edit in a shuffled vocabulary: a word of nine letters has hundreds.
Tasks therefore probe the edits against Bloom filters of the vocabulary, one
for each word length, that are broadcast in rounds of bounded size. The few
edits that a filter lets pass go on to a join with the vocabulary, which takes
out the false ones.

A filter is a row of 64-bit blocks. A word sets four bits of one block, so a
probe reads a single number. Hashes are sums over the letters, so the hash of an
edit follows from that of its word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.batches import portions, texts_of
from starcube.llm.storage import written
from starcube.operators.keys import stable

BATCH_BYTES = 4_000_000
#: A task hands on its counts when it holds this many distinct words.
COUNTED_TOGETHER = 300_000
WORD_BYTES = 1_000_000
#: Letters of a word once A to Z are lower-case.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: Longer words share one filter.
LONGEST = 64
BITS_PER_WORD = 24
#: Bytes of filter blocks that are broadcast in one round.
FILTER_BYTES = 64 << 20
SEGMENT = 1 << 15
EDITED_TOGETHER = 1 << 13


def count_words(documents: DataFrame, text_col: str = "text", shortest: int = 6) -> DataFrame:
    """(word, n): how often each run of Latin letters of at least ``shortest`` letters occurs, A to Z lower-cased.

    A null text has no words.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in portions(batches, "text", BATCH_BYTES):
            for text in texts_of(part, "text"):
                # On bytes, lower() changes A to Z only.
                counts.update(run.findall(text.lower().decode(errors="replace")))
            if len(counts) > COUNTED_TOGETHER:
                yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()))], schema=schema)
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=schema)

    return documents.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def powers(n: int) -> np.ndarray:
    """The factors of a word's letters in its hash."""
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, letters) for the words of each length: where they stand in ``words``, and a row of code points for each."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        text = np.array([words[i] for i in places], f"<U{size}")
        yield places, text.view(np.uint32).reshape(-1, size).astype(np.uint64)


def as_words(letters: np.ndarray) -> list[str]:
    """The words whose code points are the rows of ``letters``."""
    return np.ascontiguousarray(letters.astype(np.uint32)).view(f"<U{letters.shape[1]}").ravel().tolist()


@dataclass(frozen=True)
class Filters:
    """The layout of all filters: ``starts`` and ``blocks`` by word length, in each of ``rounds`` rounds."""

    starts: np.ndarray
    blocks: np.ndarray
    rounds: int

    def locate(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(round, block, bits) of words of one length."""
        x = hashes.copy()
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(31)
        one, six = np.uint64(1), np.uint64(63)
        bits = one << (x & six)
        for shift in (6, 12, 18):
            bits |= one << (x >> np.uint64(shift) & six)
        shard = min(length, LONGEST)
        block = (x >> np.uint64(32)) * self.blocks[shard] >> np.uint64(32)
        turn = (x >> np.uint64(24) & np.uint64(255)) % np.uint64(self.rounds)
        return turn, block + self.starts[shard], bits


def plan_filters(vocabulary: DataFrame, limit: int = FILTER_BYTES) -> Filters:
    """Filters with ``BITS_PER_WORD`` for each word, of at most about ``limit`` bytes in a round."""
    sizes = dict(vocabulary.groupBy(F.least(F.char_length("word"), F.lit(LONGEST))).count().collect())
    rounds = min(256, max(1, math.ceil(sum(sizes.values()) * BITS_PER_WORD / 8 / limit)))
    blocks = np.array([math.ceil(sizes.get(n, 0) * BITS_PER_WORD / 64 / rounds) for n in range(LONGEST + 1)], np.uint64)
    return Filters(np.cumsum(blocks) - blocks, blocks, rounds)


def filter_segments(vocabulary: DataFrame, plan: Filters) -> DataFrame:
    """(turn, segment, blocks): the filled filters, cut into segments of ``SEGMENT`` blocks."""
    schema = pa.schema([("turn", pa.int32()), ("segment", pa.int32()), ("place", pa.int32()), ("bits", pa.int64())])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "word", WORD_BYTES):
            for _, letters in by_length(part.column("word").to_pylist()):
                size = letters.shape[1]
                turn, block, bits = plan.locate((letters * powers(size)).sum(axis=1, dtype=np.uint64), size)
                columns = turn.astype(np.int32), (block // SEGMENT).astype(np.int32), (block % SEGMENT).astype(np.int32), bits.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        blocks = np.zeros(SEGMENT, np.int64)
        np.bitwise_or.at(blocks, table.column("place").to_numpy(), table.column("bits").to_numpy())
        return pa.table({"turn": [key[0].as_py()], "segment": [key[1].as_py()], "blocks": [blocks.tobytes()]}, pa.schema([("turn", pa.int32()), ("segment", pa.int32()), ("blocks", pa.binary())]))

    located = vocabulary.select("word").mapInArrow(locate, "turn int, segment int, place int, bits long")
    return located.groupBy("turn", "segment").applyInArrow(fill, "turn int, segment int, blocks binary")


def edits_in_filter(letters: np.ndarray, held: np.ndarray, plan: Filters, turn: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, edits): words of one length that turn into a word of the filter, and the edited letters.

    An edit leaves out a letter or puts a later one of the alphabet in its
    place. Every two near words are then found once, from one of them.
    """
    size, factors = letters.shape[1], powers(letters.shape[1])
    terms = letters * factors
    total = terms.sum(axis=1, dtype=np.uint64)

    def passes(hashes: np.ndarray, length: int) -> np.ndarray:
        turns, block, bits = plan.locate(hashes, length)
        return (turns == turn) & (held[block] & bits == bits)

    for begin in range(0, letters.size, EDITED_TOGETHER):
        rows, places = np.divmod(np.arange(begin, min(begin + EDITED_TOGETHER, letters.size)), size)
        old = letters[rows, places]
        hashes = total[rows, None] + (ALPHABET - old[:, None]) * factors[places, None]
        at, letter = np.nonzero(ALPHABET > old[:, None])
        hit = passes(hashes[at, letter], size)
        at, letter = at[hit], letter[hit]
        edits = letters[rows[at]]
        edits[np.arange(len(at)), places[at]] = ALPHABET[letter]
        yield rows[at], edits
    if size > 1 and plan.blocks[min(size - 1, LONGEST)]:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        moved = letters[:, 1:] * factors[:-1]
        after = np.zeros_like(letters)
        after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        # Leaving out either of two equal neighbours gives the same word.
        apart = np.ones(letters.shape, bool)
        apart[:, :-1] = letters[:, 1:] != letters[:, :-1]
        rows, places = np.nonzero(apart)
        hit = passes((before + after)[rows, places], size - 1)
        rows, places = rows[hit], places[hit]
        rest = np.arange(size - 1)
        yield rows, letters[rows[:, None], rest + (rest >= places[:, None])]


def near_words(vocabulary: DataFrame, limit: int = FILTER_BYTES) -> DataFrame:
    """(word, n, other, other_n): every two words of ``vocabulary`` (word, n) one letter apart, once.

    Words consist of letters of ``ALPHABET``. One letter apart means one
    inserted, left out or replaced.
    """
    spark = vocabulary.sparkSession
    plan = plan_filters(vocabulary, limit)
    segments = stable(filter_segments(vocabulary, plan))
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("other", pa.string())])
    found = []
    for turn in range(plan.rounds):
        filled = np.zeros((int(plan.blocks.sum()) // SEGMENT + 1) * SEGMENT, np.uint64)
        for segment, blocks in segments.where(F.col("turn") == turn).select("segment", "blocks").collect():
            filled[segment * SEGMENT : (segment + 1) * SEGMENT] = np.frombuffer(blocks, np.uint64)
        shared = spark.sparkContext.broadcast(filled)

        def edit(batches: Iterator[pa.RecordBatch], turn=turn, shared=shared) -> Iterator[pa.RecordBatch]:
            for part in portions(batches, "word", WORD_BYTES):
                words, counts = part.column("word").to_pylist(), part.column("n").to_numpy()
                for places, letters in by_length(words):
                    for rows, edits in edits_in_filter(letters, shared.value, plan, turn):
                        if len(rows):
                            own = places[rows]
                            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in own]), pa.array(counts[own]), pa.array(as_words(edits))], schema=schema)

        found.append(vocabulary.select("word", "n").mapInArrow(edit, "word string, n long, other string"))
    edits = found[0]
    for more in found[1:]:
        edits = edits.union(more)
    return edits.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where the forms lead that a word is followed through.

    Every round doubles the steps taken. A form occurs more often than its
    word, so there are no circles.
    """
    reached = stable(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(further, "root", "left_semi").take(1):
            return reached
        reached = stable(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(counts: DataFrame, rarest: int = 5, times: int = 5, limit: int = FILTER_BYTES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``counts`` (word, n) that occurs ``rarest`` times or more.

    ``n_near`` counts the words one letter apart. ``form`` is the commonest of
    them, the first in code-point order among equals, if it occurs at least
    ``times`` as often as the word, and ``form_n`` its count; otherwise both are
    null. ``root`` is where the forms lead in the end, the word itself if it has
    none. Counts of a repeated word are added up; null and empty words are left out.
    """
    vocabulary = written(counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))
    pairs = stable(near_words(vocabulary, limit))
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("least"), F.col("other").alias("word")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.least") >= times * F.col("n")
    joined = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.least")).alias("form_n"),
    )
    variants = written(joined)
    roots = last_forms(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
