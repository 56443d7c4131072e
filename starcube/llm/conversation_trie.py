"""The tree of shared beginnings of conversations.

A node stands for a sequence of turns with which conversations begin. Identical
conversations collapse into one weighted sequence first, so only distinct ones
are taken apart into their beginnings. Sequences that others go on from are no
leaves: an anti join finds the rest. All figures of a node are sums over the
sequences through it, so the depth of the tree costs no rounds, and a beginning
that a third of all conversations share is added up before it is shuffled.

A beginning is known by a 128-bit digest of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.keys import stable

READ_TOGETHER = 64
#: Ends are listed in parts: the ids from one multiple of this to the next.
IDS_PER_PART = 1 << 14


def beginnings(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, after) of conversations (conv_id, turns).

    ``keys`` holds the digest of the first 0, 1, 2, ... turns, and ``after`` the
    words from the last of these turns to the conversation's end.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("keys", pa.list_(pa.binary())), ("after", pa.list_(pa.int64()))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, READ_TOGETHER):
                part = batch.slice(at, READ_TOGETHER)
                keys, after = [], []
                for turns in part.column("turns").to_pylist():
                    running = hashlib.blake2b(digest_size=16)
                    found, words = [running.digest()], [0]
                    for turn in turns or ():
                        role, text = ((turn or {}).get(field) or "" for field in ("role", "text"))
                        role, text = role.encode(), text.encode()
                        running.update(b"%d %d " % (len(role), len(text)) + role + text)
                        found.append(running.digest())
                        words.append(len(text.split()))
                    keys.append(found)
                    after.append(np.cumsum(words[::-1])[::-1])
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), pa.array(keys, schema.field("keys").type), pa.array(after, schema.field("after").type)], schema=schema)

    return conversations.mapInArrow(digest, "conv_id long, keys array<binary>, after array<long>")


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of conversations whose ``turns_col`` is an array of structs with ``role`` and ``text``.

    A node has its ``key``, its smallest member ``conv_id``, its ``depth`` in
    turns (the root has none), ``parent_conv_id``, and the counts ``n_convs``,
    ``n_children`` and ``n_leaves`` (childless nodes below it, or itself).
    ``saved_tokens`` are the words that need not be processed again when every
    node below it, itself included, is processed once for all its members.

    ``ends`` lists the conversations that have no further turn after a node:
    (key, part, conv_ids), ascending within and over the parts.

    Null turns, roles and texts count as empty ones, null arrays as no turns.
    Rows without an id are left out. Of rows that share an id, one counts.
    """
    known = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), F.col(turns_col).alias("turns"))
    told = stable(beginnings(known).dropDuplicates(["conv_id"]).withColumn("end", F.element_at("keys", -1)))

    # Each distinct sequence with its number of conversations, told by its smallest one.
    weights = told.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = stable(weights.join(told.drop("end"), "conv_id"))
    steps = sequences.select("conv_id", "weight", F.size("keys").alias("n"), "keys", F.posexplode("keys").alias("depth", "key"))
    steps = steps.withColumn("parent", F.get("keys", F.col("depth") - 1)).withColumn("goes_on", F.col("depth") < F.col("n") - 1)
    nodes = stable(steps.groupBy("key", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("goes_on").alias("goes_on")))

    leaves = sequences.join(nodes.where("goes_on").select(F.col("key").alias("end")), "end", "left_anti")
    leaves = leaves.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n_leaves"))

    # Words told below a node, less those of its distinct nodes. A node's words belong to its smallest member.
    # From the first node that is a sequence's own, all further ones are.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"))
    told_once = sequences.join(own, "conv_id", "left").select("weight", "after", "own", F.posexplode("keys").alias("depth", "key"))
    first = F.coalesce(F.get("after", F.greatest("depth", "own")), F.lit(0))
    saved = F.col("weight") * F.get("after", "depth") - F.when(F.col("own").isNull(), 0).otherwise(first)
    savings = told_once.groupBy("key").agg(F.sum(saved).alias("saved_tokens"))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(leaves, "key").join(savings, "key").join(children, "key", "left").join(parents, "parent", "left")
    listed = told.groupBy(F.col("end").alias("key"), F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    columns = "key", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens"
    return full.select(*columns), listed


def digest_ends(ends: DataFrame) -> DataFrame:
    """(key, sha256): the digest of each node's end list, its ids in decimal and joined by commas.

    A list is read part by part, so its length doesn't matter.
    """
    schema = pa.schema([("key", pa.binary()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            keys, digests = [], []
            for now, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if now == key:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    keys.append(key)
                    digests.append(running.hexdigest())
                key, running = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], schema=schema)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], schema=schema)

    parts = ends.select("key", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(run, "key binary, sha256 string")
