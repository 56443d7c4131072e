"""Batches of documents of similar length, with as little padding as possible.

A batch is padded to the longest length its bucket allows. Dynamic programming
over the histogram of all lengths finds the bucket bounds that need the least
padding in total. Inside a bucket, batches take as many documents as their
token budget allows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.batches import portions
from starcube.llm.byte_bpe import PATTERN

BUCKETS = 16
BATCH_TOKENS = 65_536
NUMBERED_TOGETHER = 50_000
BATCH_BYTES = 4_000_000


def token_lengths(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens): each text's length under a byte-level vocabulary; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("lengths", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for part in portions(batches, "text", BATCH_BYTES):
            sizes = [len(encoding.encode_ordinary(t or "")) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, "doc_id long, n_tokens long")


def bucket_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets with the least padding; ``lengths`` rise.

    The cheapest way to end a bucket at length j after one that ended at i is
    cost(i) - upto(i) * length(j), a line for each i. Slopes fall and lengths
    rise, so the lowest line is always at the front of a queue.
    """
    upto, total = [], 0
    for n in counts:
        total += n
        upto.append(total)
    cost = [size * n for size, n in zip(lengths, upto)]
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        lines: deque[int] = deque()
        new, cut = list(cost), [-1] * len(lengths)
        at = lambda i, x: cost[i] - upto[i] * x
        for j, size in enumerate(lengths):
            while len(lines) > 1 and at(lines[1], size) <= at(lines[0], size):
                lines.popleft()
            if lines and at(lines[0], size) + size * upto[j] < new[j]:
                new[j], cut[j] = at(lines[0], size) + size * upto[j], lines[0]
            while len(lines) > 1:
                a, b = lines[-2], lines[-1]
                # b is never lowest if j's line passes a's before b's does.
                if (cost[j] - cost[a]) * (upto[b] - upto[a]) <= (cost[b] - cost[a]) * (upto[j] - upto[a]):
                    lines.pop()
                else:
                    break
            lines.append(j)
        cost = new
        cuts.append(cut)
    bounds, j = [], len(lengths) - 1
    for cut in reversed(cuts):
        if j >= 0 and cut[j] >= 0:
            bounds.append(lengths[j])
            j = cut[j]
    return sorted([*bounds, lengths[j]]) if lengths else []


def pack_by_length(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, n_tokens, bucket, padded_length, batch): every document's place, from (doc_id, n_tokens).

    Batches are numbered within their bucket. Each but a bucket's last holds
    ``batch_tokens`` // ``padded_length`` documents, or one that is longer than
    the budget. Lengths above 2,048 count in steps of at most a thousandth, so
    the histogram on the driver has a few thousand rows for any input.
    """
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 10)).cast("long")
    histogram = lengths.groupBy(F.ceil(F.col("n_tokens") / step) * step).agg(F.max("n_tokens").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    merged: dict[int, int] = {}
    for row in histogram:
        merged[row["size"]] = merged.get(row["size"], 0) + row["n"]
    sizes = sorted(merged)
    bounds = bucket_bounds(sizes, [merged[s] for s in sizes], buckets) or [0]
    parts = 1 + sum(merged.values()) // NUMBERED_TOGETHER
    limits = F.array(*map(F.lit, bounds))
    placed = lengths.withColumn("bucket", F.size(F.filter(limits, lambda b: b < F.col("n_tokens")))).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)))
    sums = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("bucket", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("bucket", "part").orderBy(F.xxhash64("doc_id"), "doc_id")) - 1
    numbered = placed.withColumn("here", here).join(offsets, ["bucket", "part"]).withColumn("padded_length", F.get(limits, F.col("bucket")).cast("long"))
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))))
    return numbered.select("doc_id", "n_tokens", "bucket", "padded_length", F.floor((F.col("before") + F.col("here")) / fits).alias("batch"))
