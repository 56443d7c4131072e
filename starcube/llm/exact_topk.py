"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

Vectors are dealt to shards. A shard keeps, for each dimension, the list of its
vectors in the order of that component. A query walks down all lists at once,
from the end that its own sign favours, and scores each vector when it first
meets it. No vector further down can score more than the sum of the components
just reached; once that bound is below the k-th best score, the rest of the
shard is out. The best of all shards are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8_192
QUERY_BLOCK = 1_024
#: Blocks of queries that a task holds at once.
BLOCKS_TOGETHER = 32
SCALE = 1_024
#: Up to this, doubles hold every inner product exactly. Beyond the second, it takes unbounded integers.
EXACT_DOUBLE = 1 << 53
LARGEST = 1 << 62


def best_in_shard(query: np.ndarray, vectors: np.ndarray, ascending: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, positions) of the ``k`` best vectors, equal scores by id, without those of id ``own``."""
    used = np.flatnonzero(query)
    favoured = query > 0
    if len(used) < len(query):
        ascending, favoured = ascending[:, used], favoured[used]
    seen = ids == own
    scores, places = np.empty(0, vectors.dtype), np.empty(0, np.int64)
    depth, step = 0, max(k, 16)
    while depth < len(vectors) and not seen.all():
        lists = np.where(favoured, ascending[::-1][depth : depth + step], ascending[depth : depth + step])
        met = lists.ravel() if len(used) else np.arange(len(vectors))
        new = np.zeros(len(vectors), bool)
        new[met] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        scores, places = np.r_[scores, vectors[new] @ query], np.r_[places, new]
        # Only scores that reach the k-th best need an order.
        high = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
        by_id = high[np.argsort(ids[places[high]], kind="stable")]
        top = by_id[np.argsort(-scores[by_id], kind="stable")][:k]
        scores, places = scores[top], places[top]
        depth = min(depth + step, len(vectors)) if len(used) else len(vectors)
        step *= 2
        if len(scores) == k and depth < len(vectors) and scores[-1] > query[used] @ vectors[lists[-1], used]:
            break
    return scores, places


def packed(table: pa.Table) -> tuple[bytes, bytes]:
    """Ids and scaled components of some vectors of one length, one for each id: the smallest, component by component."""
    ids = table.column("id").to_numpy().astype(np.int64)
    # A double holds the scaled component exactly, however large it is.
    scaled = np.floor(SCALE * np.stack(table.column("v").to_numpy()).astype(np.float64))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*scaled.T[::-1], ids))
        first = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, scaled = ids[first], scaled[first]
    return ids.tobytes(), scaled.tobytes()


def whole_numbers(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices, given as doubles, in a type in which every inner product of their rows is exact."""
    dim = matrices[0].shape[1]
    largest = [int(np.abs(m).max(initial=0)) for m in matrices]
    if largest[0] * largest[1] * dim < EXACT_DOUBLE:
        return list(matrices)
    if max(largest) < LARGEST and largest[0] * largest[1] * dim < LARGEST:
        return [m.astype(np.int64) for m in matrices]
    return [np.array([int(x) for x in m.ravel()], object).reshape(m.shape) for m in matrices]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors for each row that ``is_query`` picks, or all if fewer.

    A score is the inner product of the components' floor(1024 x). Equal scores
    rank by the smaller id, and scores beyond 64 bits count as the last that fits.
    Rows with a query's own id are not its candidates. Of rows that share an id,
    the one with the smallest vector counts.
    Vectors that are null or empty or hold a null or non-finite component take
    no part, nor do rows without an id. Vectors of different lengths are not
    compared.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("dim"), is_query.alias("asks"))
    shards = 1 + rows.count() // SHARD

    def dealt(some: DataFrame, name: str, blocks: int) -> DataFrame:
        schema = f"dim int, {name} int, ids binary, data binary"

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            ids, data = packed(table)
            return pa.table({"dim": [key[0].as_py()], name: [key[1].as_py()], "ids": [ids], "data": [data]}, pa.schema([("dim", pa.int32()), (name, pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]))

        return some.withColumn(name, F.pmod(F.hash("id"), F.lit(blocks))).groupBy("dim", name).applyInArrow(pack, schema)

    asked = rows.where("asks")
    blocks = 1 + asked.count() // QUERY_BLOCK
    queries = dealt(asked, "block", blocks).withColumnsRenamed({"ids": "query_ids", "data": "queries"})
    # Every shard meets every block. Tasks fetch the blocks from where they lie, so they are neither copied for each shard nor sent to the driver.
    queries = queries.repartition(1 + blocks // BLOCKS_TOGETHER, "block").hint("shuffle_replicate_nl")
    pairs = dealt(rows, "shard", shards).join(queries, "dim").select("dim", "ids", "data", "query_ids", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dim, ids, data, query_ids, queries = (c[i].as_py() for c in batch.columns)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                data, queries = whole_numbers(*(np.frombuffer(x, np.float64).reshape(-1, dim) for x in (data, queries)))
                ascending = np.argsort(data, axis=0, kind="stable")
                found = [best_in_shard(q, data, ascending, ids, own, k) for q, own in zip(queries, query_ids)]
                asked = np.repeat(query_ids, [len(s) for s, _ in found])
                scores = np.clip(np.concatenate([s for s, _ in found]), -(1 << 63), (1 << 63) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(ids[np.concatenate([p for _, p in found])]), pa.array(scores)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
