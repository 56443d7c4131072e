"""The operators applied to a folder of input tables with production parameters.

Each function takes a session and the folder and returns one row for each
input row it is about. Texts are summed up as digests, so a result stays small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import byte_bpe, exact_topk, html_text, length_buckets, quality_classifier, quality_rules, simhash_dedup, substring_dedup, word_bpe
from starcube.operators.keys import stable


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def vocabulary() -> dict[bytes, int]:
    """The ranks of the multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def remove_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of each document that repeated 20-word passages cover, and a digest of the words kept."""
    kept = substring_dedup.remove_repeated_passages(table(spark, input_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's quality score; the model learns from labels of ids that are not held out."""
    documents = table(spark, input_dir, "documents")
    model = quality_classifier.train(documents, table(spark, input_dir, "labels"), ~held_out())
    scores = quality_classifier.score(documents.select("doc_id", "text"), model, keep=["doc_id"])
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its group of near copies."""
    found = simhash_dedup.near_duplicates(table(spark, input_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def search_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten vectors closest to every hundredth one, by inner product over all others."""
    return exact_topk.top_inner_products(table(spark, input_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's length in tokens, its length bucket and its batch."""
    return length_buckets.pack_by_length(stable(length_buckets.token_lengths(table(spark, input_dir, "documents"), vocabulary())))


def render_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(table(spark, input_dir, "pages"))


def encode_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = vocabulary()
    encoded = byte_bpe.encode(table(spark, input_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    packed, decoded = byte_bpe.packed_ids(spark, F.col("ids"), ranks), byte_bpe.decode(spark, F.col("ids"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(packed, 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def encode_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Digests of each document's ids under the lower-case word vocabulary and of the text they decode to."""
    words = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = word_bpe.encode(table(spark, input_dir, "documents").select("doc_id", "text"), words).select("doc_id", "ids")
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    return word_bpe.decode(encoded, words).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *digests)


def apply_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's counts, distances to its language and verdict."""
    return quality_rules.apply_rules(table(spark, input_dir, "documents"))
