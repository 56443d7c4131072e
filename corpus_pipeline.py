"""From raw documents to packed training batches, in five stages.

Each stage works on what the one before it kept. Between stages the documents
are written as Parquet. A run that is given a folder keeps them there, and a
later run with the same folder goes on after the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import length_buckets, quality_classifier, quality_rules, simhash_dedup, substring_dedup
from starcube.llm.queries import held_out, table, vocabulary
from starcube.llm.storage import new_folder, written
from starcube.operators.keys import stable


ROW = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``ROW`` for each row, in the order of ids; rows without an id come last.

    Unique ids are taken as they are. Otherwise the rows are sorted and
    numbered, and written so that the numbers stay.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.rand(1))
    return written(ordered.withColumn(ROW, F.monotonically_increasing_id()))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` except the rows whose number is a ``doc_id`` of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier holds for good ones."""
    model = quality_classifier.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out())
    return quality_classifier.score(docs, model).where("score >= 0.5").select(docs.columns)


def drop_malformed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    rows = keyed(docs)
    return without(rows, quality_rules.apply_rules(rows, ROW).where("not kept")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id."""
    rows = keyed(docs)
    return without(rows, simhash_dedup.near_duplicates(rows, id_col=ROW).where("doc_id != component_id")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document or place holds already."""
    kept = substring_dedup.remove_repeated_passages(keyed(docs), id_col=ROW)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its length bucket and batch, beside its cleaned text."""
    rows = keyed(docs).select(ROW, "doc_id", "text")
    places = length_buckets.pack_by_length(stable(length_buckets.token_lengths(rows, vocabulary(), ROW)))
    return places.withColumnRenamed("doc_id", ROW).join(rows, ROW).select("doc_id", *places.columns[1:], "text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_malformed),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed batches with their texts.

    ``folder`` holds what each stage kept, and the table ``finished`` of stages
    and their paths. Stages listed there are read, not run again. A stage that
    was stopped starts anew under another path, and nothing is deleted. Without
    ``folder``, the run has one of its own.
    """
    folder = folder or new_folder(spark)
    note = lambda *rows: spark.createDataFrame(rows, "stage string, path string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
    note()
    finished = dict(spark.read.schema("stage string, path string").parquet(f"{folder}/finished").collect())
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name in finished:
            docs = spark.read.parquet(finished[name])
        else:
            path = f"{folder}/{name}-{uuid.uuid4().hex}"
            docs = written(stage(spark, docs, sf_dir), path)
            note((name, path))
    return docs
