"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is split into words by the tokenizer's pattern. A word starts as its
single bytes; the adjacent pair with the lowest rank is merged again and again
until no pair has a rank. The ranks are a constant of the query: a hash table
held as an array of small maps, because Spark looks a key up in a map by
walking through it.

Most words of a corpus are few distinct ones. The commonest words of a bounded
sample are encoded once, and their ids are a second such constant. Any other
word is merged where it stands, so the sample changes the speed only.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.columns import let
from starcube.operators.keys import stable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COMMON_WORDS = 200_000
SAMPLE_DOCUMENTS = 50_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}


def constant(spark: SparkSession, name: str, value: DataFrame) -> Column:
    """The single value of a table as a constant that plans mention by name only: a session variable."""
    kind = value.schema.fields[0].dataType.simpleString()
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {kind}")
    spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{value}})", value=value)
    return F.expr(name)


def lookup(spark: SparkSession, name: str, entries: DataFrame) -> Callable[[Column], Column]:
    """A function from a binary ``key`` to its ``value`` (null if absent), for a table of bounded size."""
    slots = 1 + 2 * entries.count()
    at = lambda key: F.pmod(F.hash(key), F.lit(slots))
    filled = entries.groupBy(at(F.col("key")).alias("at")).agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("held"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("at")).join(filled, "at", "left")
    in_order = F.array_sort(F.collect_list(F.struct("at", "held")), lambda a, b: a.at - b.at)
    table = constant(spark, name, every.agg(F.transform(in_order, lambda x: x.held)))
    return lambda key: F.get(table, at(key))[key]


def merge(word: Column, rank: Callable[[Column], Column]) -> Column:
    """The token ids of one word (binary).

    The fold keeps the word's pieces and, for each, the rank of the piece that
    it makes with the next one. A merge touches two of these ranks. Once no
    rank is left, the remaining steps pass the pieces on.
    """
    state = lambda pieces, ranks: F.struct(pieces.alias("pieces"), ranks.alias("ranks"))

    def joined(s: Column, at: Column) -> Column:
        p, r = s.pieces, s.ranks

        def put(piece: Column) -> Column:
            before = F.when(at > 1, F.concat(F.slice(r, F.lit(1), at - 2), F.array(rank(F.concat(F.get(p, at - 2), piece))))).otherwise(F.slice(r, F.lit(1), F.lit(0)))
            pieces = F.concat(F.slice(p, F.lit(1), at - 1), F.array(piece), F.slice(p, at + 2, F.size(p)))
            return state(pieces, F.concat(before, F.array(rank(F.concat(piece, F.get(p, at + 1)))), F.slice(r, at + 2, F.size(r))))

        return let(F.concat(F.get(p, at - 1), F.get(p, at)), put)

    def step(s: Column, _: Column) -> Column:
        return let(F.array_min(s.ranks), lambda least: F.when(least.isNull(), s).otherwise(let(F.array_position(s.ranks, least).cast("int"), lambda at: joined(s, at))))

    size = F.octet_length(word)
    places = F.sequence(F.lit(1), size)
    single = F.transform(places, lambda i: F.substring(word, i, F.lit(1)))
    pairs = F.transform(places, lambda i: F.when(i < size, rank(F.substring(word, i, F.lit(2)))))
    return F.transform(F.aggregate(places, state(single, pairs), step).pieces, rank)


def split_words(text: Column) -> Column:
    """The words that are encoded apart, as binary values; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){PATTERN}"), F.lit(0))
    return F.transform(found, lambda w: w.cast("binary"))


def encode(documents: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "ids", common: int = COMMON_WORDS) -> DataFrame:
    """``documents`` with the token ids of each text in the array ``out``.

    A null or empty text has none. Special tokens are not known: their strings
    are ordinary text. ``ranks`` must hold every single byte.
    """
    spark = documents.sparkSession
    rank = lookup(spark, "bpe_ranks", spark.createDataFrame(list(ranks.items()), "key binary, value int"))
    texts = documents.select(F.col(text_col).alias("text"))
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count())), seed=1)
    often = sample.select(F.explode(split_words(F.col("text"))).alias("key")).groupBy("key").count().orderBy(F.desc("count"), "key").limit(common)
    known = lookup(spark, "bpe_common_words", stable(often.select("key").repartition(64).withColumn("value", merge(F.col("key"), rank))))
    ids = F.flatten(F.transform(split_words(F.col(text_col)), lambda w: F.coalesce(known(w), merge(w, rank))))
    return documents.withColumn(out, ids)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; an unknown id stands for none."""
    pieces = dict(map(reversed, ranks.items()))
    table = spark.createDataFrame([([pieces.get(i) for i in range(max(pieces) + 1)],)], "pieces array<binary>")
    return put_together(ids, constant(spark, "bpe_pieces", table))


def packed_ids(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """An array of token ids as little-endian unsigned 32-bit numbers."""
    table = spark.createDataFrame([([i.to_bytes(4, "little") for i in range(max(ranks.values()) + 1)],)], "packed array<binary>")
    return put_together(ids, constant(spark, "bpe_packed_ids", table))


def put_together(ids: Column, pieces: Column) -> Column:
    """The binary pieces of all ids in a row. Text is only the carrier: its bytes are not interpreted."""
    return F.array_join(F.transform(ids, lambda i: F.get(pieces, i).cast("string")), "").cast("binary")
