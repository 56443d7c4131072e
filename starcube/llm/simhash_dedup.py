"""Near-duplicate groups by SimHash fingerprints, found through vantage-point trees.

A fingerprint sums up a document's word shingles in 64 bits; documents link
when their fingerprints differ in few bits. Exact copies share a fingerprint,
so the search runs over distinct fingerprints only.

A vantage-point tree splits fingerprints by their distance to a vantage point:
inside or outside a radius. By the triangle inequality, a fingerprint can only
have neighbours across the border if its own distance is within ``max_bits`` of
the radius. The top of the tree is built from a bounded sample and deals the
fingerprints to shards. Those near a border also visit the shards across it, so
every pair within ``max_bits`` meets in exactly one shard, where the tree goes
on. A dense group yields a star of links, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.batches import portions, texts_of
from starcube.llm.components import connected_components
from starcube.operators.keys import stable

SHARD = 30_000
SAMPLE = 50_000
LEAF = 96
BATCH_BYTES = 4_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles; a shorter text is one shingle, an empty one gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for n in map(len, words):
        at += n + 1
        ends.append(at)
    begins = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(begins, ends[min(shingle, len(ends)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): each document's fingerprint as a signed 64-bit number."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text", BATCH_BYTES):
            found = np.array([fingerprint(t, shingle) for t in texts_of(part, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(make, "doc_id long, fp long")


def grow_tree(sample: np.ndarray, shards: int, rng: np.random.Generator):
    """A tree of (vantage, radius, inside, outside) with about ``shards`` leaves; a leaf is None."""
    if shards < 2 or len(sample) < 2:
        return None
    vantage = sample[rng.integers(len(sample))]
    distance = np.bitwise_count(sample ^ vantage)
    radius = int(np.median(distance))
    inside = distance <= radius
    if inside.all():
        radius -= 1
        inside = distance <= radius
        if not inside.any():
            return None
    return vantage, radius, grow_tree(sample[inside], shards // 2, rng), grow_tree(sample[~inside], shards - shards // 2, rng)


def dealt(tree, points: np.ndarray, home: np.ndarray, max_bits: int, path: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, positions in ``points``, at home) for each leaf that holds or is visited by some points."""
    todo = [(tree, np.arange(len(points)), home, path)]
    while todo:
        node, at, home, path = todo.pop()
        if not len(at):
            continue
        if node is None:
            yield path, at, home
            continue
        vantage, radius, inner, outer = node
        distance = np.bitwise_count(points[at] ^ vantage).astype(np.int64)
        inside = distance <= radius
        # Of a pair that the border parts, the inner point visits the outer one.
        goes_in = np.where(home, inside, distance - max_bits <= radius)
        goes_out = distance + max_bits > radius
        todo.append((inner, at[goes_in], home[goes_in], 2 * path))
        todo.append((outer, at[goes_out], (home & ~inside)[goes_out], 2 * path + 1))


def star(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of ``n`` nodes is connected to by the links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def close_links(points: np.ndarray, home: np.ndarray, max_bits: int, seed: int = 0) -> np.ndarray:
    """For each point of a shard, one that it is linked to, directly or over others; else itself.

    Pairs of two visitors are left to the shards where one of them is at home.
    """
    rng, links, held = np.random.default_rng(seed), [], 0
    root = np.arange(len(points))

    def settle() -> None:
        nonlocal root, links, held
        pairs = np.concatenate([np.stack([np.arange(len(points)), root]), *links], axis=1)
        root, links, held = star(len(points), *pairs), [], 0

    todo = [(np.arange(len(points)), home)]
    while todo:
        at, own = todo.pop()
        homes = at[own]
        if len(homes) > LEAF:
            tree = grow_tree(points[homes], 2, rng)
            parts = list(dealt(tree, points[at], own, max_bits)) if tree else []
            if len(parts) == 2 and max(p[2].sum() for p in parts) < 0.9 * len(homes):
                todo += [(at[i], own_part) for _, i, own_part in parts]
                continue
        rows = max(1, 1_000_000 // max(len(homes), 1))
        for k in range(0, len(at), rows):
            i, j = np.nonzero(np.bitwise_count(points[at[k : k + rows], None] ^ points[None, homes]) <= max_bits)
            a, b = at[k + i], homes[j]
            apart = root[a] != root[b]
            links.append(np.stack([a[apart], b[apart]]))
            held += int(apart.sum())
            if held > 500_000:
                settle()
    settle()
    return root


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of the ``distinct`` fingerprints (column ``fp``) within ``max_bits`` of another."""
    n = distinct.count()
    shards = min(1 + n // SHARD, SAMPLE // 32)
    sample = distinct.sample(min(1.0, SAMPLE / max(n, 1)), seed=1).limit(2 * SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    tree = grow_tree(np.sort(sample), shards, np.random.default_rng(1))

    def deal(batches):
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, at, home in dealt(tree, points, np.ones(len(points), bool), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), leaf)), pa.array(points[at].view(np.int64)), pa.array(home)], names=["shard", "fp", "home"])

    def link(shard: pa.Table) -> pa.Table:
        fp = shard.column("fp").to_numpy()
        root = close_links(fp.view(np.uint64), shard.column("home").to_numpy().astype(bool), max_bits)
        linked = np.flatnonzero(root != np.arange(len(fp)))
        return pa.table({"a": fp[linked], "b": fp[root[linked]]})

    return distinct.mapInArrow(deal, "shard long, fp long, home boolean").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fp, component_id): each document's fingerprint and the smallest id reachable over links.

    Null and empty texts have fingerprint zero and link like any other. A row
    without an id gets its group's component, null if no row of it has an id.
    """
    prints = stable(fingerprints(documents, shingle, id_col, text_col))
    first = stable(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(linked_fingerprints(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
